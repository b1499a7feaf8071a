-- The headers of the well-formed files.
SELECT
    file_path,
    position,
    raw_header,
    regexp_replace(lower(replace(raw_header, ' ', '_')), '^[\s\x85\xA0]+|[\s\x85\xA0]+$', '', 'g')
        AS staged_name,
    trim(regexp_replace(
        regexp_replace(strip_accents(staged_name), '[^a-z0-9_]', '', 'g'), '_+', '_', 'g'
    ), '_') AS clean_name,
    replace(replace(replace(clean_name, 'codigo', 'cd'), 'nome', 'nm'), 'valor', 'vl')
        AS silver_name
FROM (
    SELECT file_path, unnest(header) AS raw_header, generate_subscripts(header, 1) AS position
    FROM (
        SELECT file_path, arg_min(fields, record_no) AS header
        FROM csv_records
        GROUP BY file_path
        HAVING bool_and(quotes_closed) AND max(len(fields)) = len(header)
    )
)
