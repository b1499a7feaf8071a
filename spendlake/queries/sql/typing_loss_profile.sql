WITH typed_columns AS (
    SELECT replace(replace(column_name, 'codigo', 'cd'), 'valor', 'vl') AS column_name
    FROM (DESCRIBE SELECT COLUMNS('^(codigo|valor)_'), 0 AS ano, 0 AS mes FROM stg_gastos)
)
SELECT
    column_name,
    count(typed_cells.column_name) - count(raw) AS n_source_null,
    count(raw) - count(value) AS n_lost,
    count(value) AS n_typed,
    count(DISTINCT value) AS n_distinct
FROM typed_columns
LEFT JOIN typed_cells USING (column_name)
GROUP BY ALL
