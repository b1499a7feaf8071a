WITH files AS (
    SELECT file_path
    FROM csv_headers
    WHERE staged_name = 'valor_empenhado'
    GROUP BY file_path
    HAVING count(*) = 1
), numbers AS (
    SELECT
        file_path,
        value,
        try_cast(regexp_extract(
            translate(value, ',.', '.'),
            '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
        ) AS DOUBLE) AS number
    FROM csv_cells
    WHERE staged_name = 'valor_empenhado'
)
SELECT
    file_path,
    if(count(value) = count(number), 'converted', 'failed') AS status,
    if(status = 'converted', count(number), NULL) AS n_values,
    if(status = 'converted', sum(number), NULL) AS total
FROM files
LEFT JOIN numbers USING (file_path)
GROUP BY file_path
