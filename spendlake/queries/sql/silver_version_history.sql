SELECT
    row_number() OVER (ORDER BY extract_date) - 1 AS version,
    extract_date,
    count(*) AS n_rows,
    sum(vl_pago_r) AS paid,
    extract_date = max(extract_date) OVER () AS is_current
FROM extracts
GROUP BY extract_date
