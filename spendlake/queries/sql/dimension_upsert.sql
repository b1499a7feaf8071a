SELECT
    dimension,
    id,
    first(nome ORDER BY extract_date DESC, n DESC, nome) FILTER (nome IS NOT NULL) AS nome,
    min(extract_date) AS first_seen,
    max(extract_date) AS last_seen,
    last_seen = (SELECT max(extract_date) FROM bronze_gastos) AS is_active
FROM (SELECT dimension, id, nome, extract_date, count(*) AS n FROM extract_members GROUP BY ALL)
WHERE id IS NOT NULL
GROUP BY dimension, id
