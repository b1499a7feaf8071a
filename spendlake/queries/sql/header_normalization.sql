SELECT
    raw_header,
    staged_name,
    silver_name,
    CASE silver_name[:3] WHEN 'vl_' THEN 'decimal(18,2)' WHEN 'cd_' THEN 'int' ELSE 'string' END
        AS silver_type,
    count(DISTINCT file_path) AS n_files
FROM csv_headers
GROUP BY ALL
