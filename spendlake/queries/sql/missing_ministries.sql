WITH dated AS (
    SELECT *, ano * 12 + mes AS month FROM silver WHERE is_valid AND cd_unidade_gestora > 0
), known AS (
    SELECT cd_unidade_gestora, month, cd_orgao_superior
    FROM dated
    WHERE cd_orgao_superior > 0
    GROUP BY cd_unidade_gestora, month, cd_orgao_superior
    QUALIFY row_number() OVER (
        PARTITION BY cd_unidade_gestora, month ORDER BY count(*) DESC, cd_orgao_superior
    ) = 1
), missing AS (
    SELECT
        cd_unidade_gestora, month, ano, mes, count(*) AS n_rows, coalesce(sum(vl_pago_r), 0) AS paid
    FROM dated
    WHERE cd_orgao_superior IS NULL OR cd_orgao_superior <= 0
    GROUP BY ALL
)
SELECT cd_unidade_gestora, ano, mes, cd_orgao_superior, n_rows, paid
FROM missing ASOF LEFT JOIN known USING (cd_unidade_gestora, month)
