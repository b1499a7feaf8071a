SELECT
    * EXCLUDE (source_file_name),
    TIMESTAMPTZ '2026-01-15 12:00:00+00' AS load_timestamp,
    source_file_name
FROM csv_rows
