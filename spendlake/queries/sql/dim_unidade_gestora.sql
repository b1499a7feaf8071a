SELECT DISTINCT
    cd_unidade_gestora AS id_unidade_gestora,
    nm_unidade_gestora AS nome_unidade_gestora
FROM silver
