SELECT dimension, id, ano, member_names.nome, count(*) AS n_rows, sum(COLUMNS('^vl_'))
FROM members
LEFT JOIN member_names USING (dimension, id)
GROUP BY ALL
