SELECT DISTINCT
    ano,
    mes,
    CASE WHEN ano BETWEEN 1000 AND 9999 THEN make_date(ano, 1, 1) END AS data_ref,
    1 + (mes > 6)::INTEGER AS semestre
FROM silver
