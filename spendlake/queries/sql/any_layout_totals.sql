WITH periods AS (
    SELECT
        file_path,
        record_no,
        list_transform(string_split(value, '/'), lambda piece:
            try_cast(regexp_extract(piece, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)
        ) AS period
    FROM csv_cells
    JOIN csv_layouts USING (file_path)
    WHERE clean_name = period_column
)
SELECT
    period[1] AS ano,
    period[2] AS mes,
    silver_name AS measure,
    count(*) AS n_records,
    sum(try_cast(regexp_extract(
        translate(replace(value, 'R$', ''), ',.', '.'),
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1
    ) AS DECIMAL(18, 2))) AS total
FROM csv_cells
JOIN csv_layouts USING (file_path)
LEFT JOIN periods USING (file_path, record_no)
WHERE NOT has_clash AND silver_name[:3] = 'vl_'
GROUP BY ALL
