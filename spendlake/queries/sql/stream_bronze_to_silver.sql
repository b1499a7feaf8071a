SELECT extract_date, ano, mes, count(*) AS n_rows, sum(COLUMNS('^vl_')) FROM extracts GROUP BY ALL
