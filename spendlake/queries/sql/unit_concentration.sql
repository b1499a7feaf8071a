SELECT
    *,
    row_number() OVER ranking AS position,
    (sum(paid) OVER ranking)::DOUBLE / sum(paid) OVER whole AS cumulative_share,
    CASE
        WHEN (sum(paid) OVER ranking - paid) * 100 < 80 * sum(paid) OVER whole THEN 'A'
        WHEN (sum(paid) OVER ranking - paid) * 100 < 95 * sum(paid) OVER whole THEN 'B'
        ELSE 'C'
    END AS band
FROM (
    SELECT ano, id_unidade_gestora, sum(vl_pago_r) AS paid
    FROM fact
    WHERE is_valid AND id_unidade_gestora IS NOT NULL
    GROUP BY ALL
    HAVING paid > 0
)
WINDOW whole AS (PARTITION BY ano), ranking AS (whole ORDER BY paid DESC, id_unidade_gestora)
