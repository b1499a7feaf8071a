WITH source_columns AS (
    SELECT replace(replace(replace(column_name, 'codigo', 'cd'), 'nome_', 'nm_'), 'valor', 'vl') AS name
    FROM (DESCRIBE stg_gastos)
), tables AS (
    SELECT
        'silver_db' AS database_name,
        'tb_stg_gastos' AS table_name,
        (SELECT list(name) FROM source_columns) || ['ano', 'mes', 'dt_processamento'] AS names,
        count(*) AS n_rows
    FROM stg_gastos
    UNION ALL
    SELECT
        'gold_db',
        'ft_gastos',
        (SELECT list(name) FROM source_columns WHERE name[:3] = 'vl_') || [
            'ano', 'mes', 'id_orgao', 'id_gestao', 'id_unidade_gestora', 'id_unidade_orcamentaria',
            'dt_carga'],
        count(*)
    FROM stg_gastos
    UNION ALL
    SELECT 'gold_db', 'dim_tempo', ['ano', 'mes', 'data_ref', 'semestre'], count(DISTINCT (ano, mes))
    FROM silver
    UNION ALL
    SELECT
        'gold_db',
        'dim_' || name,
        ['id_' || name, 'nome_' || name],
        (SELECT count(DISTINCT (id, nome)) FROM members WHERE dimension = name)
    FROM unnest(['orgao', 'gestao', 'unidade_gestora', 'unidade_orcamentaria']) AS each(name)
)
SELECT
    database_name,
    table_name,
    column_name,
    CASE
        WHEN column_name SIMILAR TO '(cd|id)_.*|ano|mes|semestre' THEN 'int'
        WHEN column_name SIMILAR TO 'vl_.*' THEN 'decimal(18,2)'
        WHEN column_name SIMILAR TO 'dt_.*|load_timestamp' THEN 'timestamp'
        WHEN column_name = 'data_ref' THEN 'date'
        ELSE 'string'
    END AS data_type,
    table_name = 'ft_gastos' AND column_name IN ('ano', 'mes') AS is_partition,
    n_rows
FROM (SELECT *, unnest(names) AS column_name FROM tables)
