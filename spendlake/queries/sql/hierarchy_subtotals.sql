WITH levels AS (
    SELECT
        ano,
        (3 - bit_count(grouping(cd_orgao_superior, cd_orgao_subordinado, cd_unidade_gestora)))::INTEGER
            AS depth,
        cd_orgao_superior,
        cd_orgao_subordinado,
        cd_unidade_gestora,
        count(*) AS n_rows,
        coalesce(sum(vl_pago_r), 0) AS paid
    FROM silver
    WHERE is_valid
    GROUP BY ano, ROLLUP (cd_orgao_superior, cd_orgao_subordinado, cd_unidade_gestora)
)
SELECT *, if(depth > 0, paid::DOUBLE / nullif(sum(paid) OVER siblings, 0), NULL) AS share_of_parent
FROM levels
WINDOW siblings AS (
    PARTITION BY ano, depth, if(depth > 1, cd_orgao_superior, 0), if(depth > 2, cd_orgao_subordinado, 0))
