SELECT column_name, raw, value::INTEGER AS code, count(*) AS n_rows
FROM typed_cells
WHERE column_name[:3] = 'cd_' AND raw IS NOT NULL
GROUP BY ALL
