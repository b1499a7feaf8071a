SELECT
    ano,
    mes,
    cd_orgao_superior AS id_orgao,
    cd_gestao AS id_gestao,
    cd_unidade_gestora AS id_unidade_gestora,
    cd_unidade_orcamentaria AS id_unidade_orcamentaria,
    COLUMNS('^vl_'),
    extract_date
FROM extracts
