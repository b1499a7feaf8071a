SELECT DISTINCT
    cd_orgao_superior AS id_orgao,
    nm_orgao_superior AS nome_orgao
FROM silver
