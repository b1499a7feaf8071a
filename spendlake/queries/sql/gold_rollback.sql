-- Each version with the days whose refreshes it holds. Version 4 restores version 1.
WITH held AS (
    SELECT version::BIGINT AS version, make_date(2026, 1, unnest(days)) AS extract_date
    FROM (VALUES (0, [12]), (1, [12, 13]), (2, [12, 13, 15]), (3, [12, 13, 15, 16]),
        (4, [12, 13]), (5, [12, 13, 17])) AS versions (version, days)
), facts AS (
    SELECT *, extract_date = max(extract_date) OVER (PARTITION BY version) AS is_newest
    FROM held JOIN extract_facts USING (extract_date)
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY version, ano, mes)
), newest_members AS (
    SELECT * FROM held JOIN extract_members USING (extract_date)
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY version)
), sizes AS (
    SELECT version, 'ft_gastos' AS table_name, count(*) AS n_rows,
        count(DISTINCT (ano, mes)) AS n_periods, sum(vl_pago_r) AS paid
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT version, 'dim_tempo', count(DISTINCT (ano, mes)), NULL, NULL
    FROM facts WHERE is_newest GROUP BY version
    UNION ALL
    SELECT version, 'dim_' || dimension, count(DISTINCT (id, nome)), NULL, NULL
    FROM newest_members GROUP BY version, dimension
), everything AS (
    SELECT DISTINCT version, unnest(['ft_gastos', 'dim_tempo', 'dim_orgao', 'dim_gestao',
        'dim_unidade_gestora', 'dim_unidade_orcamentaria']) AS table_name
    FROM held
)
SELECT version, table_name, coalesce(n_rows, 0) AS n_rows,
    if(table_name = 'ft_gastos', coalesce(n_periods, 0), NULL) AS n_periods, paid
FROM everything LEFT JOIN sizes USING (version, table_name)
