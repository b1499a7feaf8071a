SELECT cd_unidade_gestora, ano, count(*) AS n_rows, sum(vl_pago_r) AS paid
FROM silver
WHERE cd_unidade_gestora IN (SELECT code FROM unit_names WHERE contains(name, 'coordenacao'))
GROUP BY ALL
