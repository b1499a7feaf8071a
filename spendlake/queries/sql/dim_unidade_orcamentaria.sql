SELECT DISTINCT
    cd_unidade_orcamentaria AS id_unidade_orcamentaria,
    nm_unidade_orcamentaria AS nome_unidade_orcamentaria
FROM silver
