WITH rushes AS (
    SELECT
        id_unidade_gestora,
        ano,
        coalesce(sum(vl_liquidado_r), 0) AS year_liquidated,
        coalesce(sum(vl_liquidado_r) FILTER (mes = 12), 0) AS december_liquidated,
        december_liquidated::DOUBLE / year_liquidated AS december_share,
        ano - row_number() OVER (PARTITION BY id_unidade_gestora ORDER BY ano) AS run
    FROM fact
    WHERE is_valid AND id_unidade_gestora IS NOT NULL
    GROUP BY id_unidade_gestora, ano
    HAVING year_liquidated > 0 AND 4 * december_liquidated > year_liquidated
)
SELECT
    * EXCLUDE (run),
    (row_number() OVER (PARTITION BY id_unidade_gestora, run ORDER BY ano))::INTEGER AS streak
FROM rushes
