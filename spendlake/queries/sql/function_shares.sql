SELECT
    *,
    paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY ano, cd_funcao), 0) AS share_of_funcao,
    paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY ano), 0) AS share_of_year
FROM (
    SELECT ano, cd_funcao, cd_subfuncao, coalesce(sum(vl_pago_r), 0) AS paid
    FROM silver
    WHERE is_valid
    GROUP BY ALL
)
