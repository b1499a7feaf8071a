-- One row per data record and header of each well-formed file.
SELECT
    csv_headers.*,
    record_no,
    CASE WHEN fields[position] NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN fields[position] END AS value
FROM csv_records
JOIN csv_headers USING (file_path)
WHERE record_no > 1
