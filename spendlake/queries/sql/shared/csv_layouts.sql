-- What the headers of each well-formed file amount to.
SELECT
    file_path,
    coalesce(
        min(clean_name) FILTER (clean_name = 'ano_e_mes_do_lancamento'),
        arg_min(clean_name, position) FILTER (
            clean_name LIKE '%ano%' AND clean_name LIKE '%mes%' AND clean_name LIKE '%lancamento%'),
        arg_min(clean_name, position) FILTER (clean_name LIKE '%ano%' AND clean_name LIKE '%mes%')
    ) AS period_column,
    count(DISTINCT silver_name) < count(*) AS has_clash,
    list(DISTINCT silver_name) AS silver_names,
    count(DISTINCT clean_name) = count(*) AND bool_and(clean_name IN (
        SELECT column_name
        FROM (DESCRIBE SELECT * EXCLUDE (load_timestamp, source_file_name) FROM stg_gastos)
    )) AS is_loadable
FROM csv_headers
GROUP BY file_path
