WITH loads AS (
    SELECT
        source_file_name,
        load_timestamp,
        count(*) AS n_rows,
        sum(vl_pago_r) AS paid,
        list_sort(list(texts)) AS content
    FROM (SELECT *, [*COLUMNS('^(ano_e|codigo|nome|valor)_')] AS texts FROM silver)
    GROUP BY ALL
)
SELECT
    source_file_name,
    load_timestamp,
    (row_number() OVER file)::INTEGER AS load_no,
    n_rows,
    paid,
    if(load_no > 1, content IS NOT DISTINCT FROM lag(content) OVER file, NULL) AS same_as_previous
FROM loads
WINDOW file AS (PARTITION BY source_file_name ORDER BY load_timestamp)
QUALIFY count(*) OVER (PARTITION BY source_file_name) > 1
