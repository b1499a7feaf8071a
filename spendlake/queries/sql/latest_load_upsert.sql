SELECT source_file_name, ano, mes, load_timestamp, count(*) AS n_rows, sum(vl_pago_r) AS paid
FROM silver
GROUP BY source_file_name, ano, mes, load_timestamp
QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY source_file_name)
