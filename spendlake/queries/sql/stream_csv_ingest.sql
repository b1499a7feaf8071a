SELECT source_file_name, ano, mes, count(*) AS n_rows, sum(vl_pago_r) AS paid
FROM typed(csv_rows)
GROUP BY ALL
