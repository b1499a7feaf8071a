SELECT raw, amount, count(*) AS n_cells
FROM (SELECT unnest([*COLUMNS('^valor_')]) AS raw, unnest([*COLUMNS('^vl_')]) AS amount FROM silver)
WHERE raw IS NOT NULL
GROUP BY ALL
