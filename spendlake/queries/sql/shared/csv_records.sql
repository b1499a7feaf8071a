-- The records of each candidate file, the header being number 1, by a regular expression.
WITH texts AS (
    SELECT
        file_path,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(hex(file_bytes), '..'), lambda byte: chr(('0x' || byte)::INTEGER)
        ), ''), '') || E'\r\n' AS text,
        '(?:"(?:[^"]|"")*"(?:[^";\n][^;\n]*)?|[^";\n][^;\n]*|)' AS field
    FROM csv_files
    WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
), split AS (
    SELECT
        file_path,
        field,
        regexp_full_match(text, format('(?:{0}[;\n])*', field)) AS quotes_closed,
        list_filter(list_transform(
            regexp_extract_all(text, format('(?:{0};)*{0}\n', field)),
            lambda line: regexp_replace(line, '\r?\n$', '')
        ), lambda line: line <> '') AS lines
    FROM texts
)
SELECT
    file_path,
    quotes_closed,
    generate_subscripts(lines, 1) AS record_no,
    list_transform(
        regexp_extract_all(unnest(lines) || ';', format('({0});', field), 1),
        lambda text: CASE WHEN text LIKE '"%'
            THEN replace(regexp_extract(text, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(text, '^"(?:[^"]|"")*"', '')
            ELSE text END
    ) AS fields
FROM split
