SELECT
    (row_number() OVER (ORDER BY paid DESC NULLS LAST, id_orgao NULLS LAST))::INTEGER AS position,
    id_orgao,
    (SELECT nome FROM member_names WHERE dimension = 'orgao' AND id = id_orgao) AS nome_orgao,
    paid
FROM (SELECT id_orgao, sum(vl_pago_r) AS paid FROM fact WHERE ano = 2025 GROUP BY ALL)
QUALIFY position <= 100
