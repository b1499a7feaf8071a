SELECT dimension, id, count(*) AS n_rows, sum(vl_pago_r) AS paid
FROM (
    SELECT *
    FROM extract_members
    WHERE extract_date IN ('2026-01-13', '2026-01-17')
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY ano, mes)
)
ANTI JOIN (SELECT * FROM extract_members WHERE extract_date = '2026-01-17') USING (dimension, id)
WHERE id IS NOT NULL
GROUP BY ALL
