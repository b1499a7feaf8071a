SELECT ano_e_mes_do_lancamento AS raw, ano, mes, is_valid, count(*) AS n_rows
FROM silver
GROUP BY ALL
