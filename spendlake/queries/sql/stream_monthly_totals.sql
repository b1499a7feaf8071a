SELECT
    ano,
    mes,
    cd_orgao_superior AS id_orgao,
    count(*) AS n_rows,
    sum(vl_empenhado_r) AS committed,
    sum(vl_liquidado_r) AS liquidated,
    sum(vl_pago_r) AS paid,
    max(load_timestamp) AS last_load
FROM silver
GROUP BY ALL
