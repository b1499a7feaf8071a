SELECT ano, mes, id_orgao, extract_date, count(*) AS n_rows, sum(vl_pago_r) AS paid
FROM extract_facts
GROUP BY ano, mes, id_orgao, extract_date
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY ano, mes)
