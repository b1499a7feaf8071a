SELECT source_file_name, count(*) AS n_rows, sum(vl_pago_r) AS paid
FROM (SELECT DISTINCT * EXCLUDE (load_timestamp) FROM silver)
GROUP BY ALL
