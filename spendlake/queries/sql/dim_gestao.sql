SELECT DISTINCT
    cd_gestao AS id_gestao,
    nm_gestao AS nome_gestao
FROM silver
