-- Each row of each extract once per named dimension.
SELECT
    unnest(['orgao', 'gestao', 'unidade_gestora', 'unidade_orcamentaria']) AS dimension,
    unnest([cd_orgao_superior, cd_gestao, cd_unidade_gestora, cd_unidade_orcamentaria]) AS id,
    unnest([nm_orgao_superior, nm_gestao, nm_unidade_gestora, nm_unidade_orcamentaria]) AS nome,
    extract_date,
    ano,
    mes,
    vl_pago_r
FROM extracts
