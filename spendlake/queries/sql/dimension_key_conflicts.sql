SELECT
    dimension,
    id,
    count(DISTINCT [nome]) AS n_names,
    count(*) AS n_fact_rows,
    coalesce(sum(vl_pago_r), 0) AS paid,
    paid * (n_names - 1) AS overstated
FROM members
WHERE id IS NOT NULL
GROUP BY dimension, id
HAVING n_names > 1
