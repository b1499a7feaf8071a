SELECT
    * EXCLUDE (is_valid),
    if(ano IS NULL, NULL, 1 + (mes > 6)::INTEGER) AS semestre,
    (SELECT nome FROM member_names WHERE dimension = 'orgao' AND id = id_orgao) AS nome_orgao,
    (SELECT nome FROM member_names WHERE dimension = 'gestao' AND id = id_gestao) AS nome_gestao,
    (
        SELECT nome FROM member_names
        WHERE dimension = 'unidade_gestora' AND id = id_unidade_gestora
    ) AS nome_unidade_gestora,
    (
        SELECT nome FROM member_names
        WHERE dimension = 'unidade_orcamentaria' AND id = id_unidade_orcamentaria
    ) AS nome_unidade_orcamentaria
FROM fact
