SELECT
    id_orgao,
    (SELECT nome FROM member_names WHERE dimension = 'orgao' AND id = id_orgao) AS nome_orgao,
    id_unidade_gestora,
    (
        SELECT nome FROM member_names
        WHERE dimension = 'unidade_gestora' AND id = id_unidade_gestora
    ) AS nome_unidade_gestora,
    vl_empenhado_r,
    vl_liquidado_r,
    vl_pago_r
FROM fact
WHERE ano = 2025 AND mes = 1
ORDER BY vl_pago_r DESC, id_orgao, id_unidade_gestora, vl_empenhado_r, vl_liquidado_r
LIMIT 100
