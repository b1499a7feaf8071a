SELECT ano, mes, count(*) AS n_rows, sum(COLUMNS('^vl_'))
FROM extracts
WHERE extract_date IN ('2026-01-13', '2026-01-17')
GROUP BY ano, mes, extract_date
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY ano, mes)
