SELECT
    file_path,
    CASE
        WHEN file_path LIKE '%/%' OR file_path NOT LIKE '%.csv' THEN 'skipped'
        WHEN hex(file_bytes) SIMILAR TO '(0A|0D0A)*' THEN 'empty'
        WHEN is_loadable IS NULL THEN 'malformed'
        WHEN is_loadable THEN 'loaded'
        ELSE 'bad_header'
    END AS status,
    if(is_loadable, n_records - 1, 0) AS n_rows
FROM csv_files
LEFT JOIN (SELECT file_path, count(*) AS n_records FROM csv_records GROUP BY ALL) USING (file_path)
LEFT JOIN csv_layouts USING (file_path)
