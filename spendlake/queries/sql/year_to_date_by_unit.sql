SELECT
    id_unidade_gestora,
    ano,
    mes,
    coalesce(sum(vl_pago_r), 0) AS paid,
    sum(coalesce(sum(vl_empenhado_r), 0)) OVER so_far AS ytd_committed,
    sum(coalesce(sum(vl_liquidado_r), 0)) OVER so_far AS ytd_liquidated,
    sum(coalesce(sum(vl_pago_r), 0)) OVER so_far AS ytd_paid
FROM fact
WHERE is_valid
GROUP BY id_unidade_gestora, ano, mes
WINDOW so_far AS (PARTITION BY id_unidade_gestora, ano ORDER BY mes)
