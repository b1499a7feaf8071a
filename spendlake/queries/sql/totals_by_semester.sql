SELECT
    ano,
    if(ano IS NULL, NULL, 1 + (mes > 6)::INTEGER) AS semestre,
    count(*) AS n_rows,
    sum(COLUMNS('^vl_'))
FROM fact
GROUP BY ALL
