WITH files AS (
    SELECT
        source_file_name,
        count(*) AS n_rows,
        sum(vl_pago_r) AS paid,
        list_sort(list(texts)) AS content
    FROM (SELECT *, [*COLUMNS('^(ano_e|codigo|nome|valor)_')] AS texts FROM typed(csv_rows))
    GROUP BY ALL
)
SELECT source_file_name, min(source_file_name) OVER (PARTITION BY content) AS copy_of, n_rows, paid
FROM files
QUALIFY source_file_name <> copy_of
