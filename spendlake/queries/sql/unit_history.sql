WITH months AS (
    SELECT cd_unidade_gestora, nm_unidade_gestora, cd_orgao_superior, make_date(ano, mes, 1) AS month
    FROM silver
    WHERE is_valid
        AND cd_unidade_gestora IS NOT NULL
        AND nm_unidade_gestora IS NOT NULL
        AND cd_orgao_superior IS NOT NULL
    GROUP BY cd_unidade_gestora, nm_unidade_gestora, cd_orgao_superior, month
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cd_unidade_gestora, month
        ORDER BY count(*) DESC, nm_unidade_gestora, cd_orgao_superior)
), changes AS (
    SELECT *
    FROM months
    WINDOW unit AS (PARTITION BY cd_unidade_gestora ORDER BY month)
    QUALIFY nm_unidade_gestora IS DISTINCT FROM lag(nm_unidade_gestora) OVER unit
        OR cd_orgao_superior IS DISTINCT FROM lag(cd_orgao_superior) OVER unit
)
SELECT
    cd_unidade_gestora,
    (row_number() OVER unit)::INTEGER AS version,
    nm_unidade_gestora,
    cd_orgao_superior,
    month AS valid_from,
    lead(month) OVER unit AS valid_to
FROM changes
WINDOW unit AS (PARTITION BY cd_unidade_gestora ORDER BY month)
