WITH ranked AS (
    SELECT
        ano,
        id_orgao,
        (row_number() OVER ministry)::INTEGER AS position,
        id_unidade_gestora,
        coalesce(sum(vl_pago_r), 0) AS paid
    FROM fact
    WHERE is_valid AND id_orgao IS NOT NULL AND id_unidade_gestora IS NOT NULL
    GROUP BY ano, id_orgao, id_unidade_gestora
    WINDOW ministry AS (
        PARTITION BY ano, id_orgao ORDER BY coalesce(sum(vl_pago_r), 0) DESC, id_unidade_gestora)
)
SELECT *
FROM ranked
LEFT JOIN (
    SELECT ano + 1 AS ano, id_orgao, id_unidade_gestora, position AS previous_position FROM ranked
) USING (ano, id_orgao, id_unidade_gestora)
WHERE position <= 3
