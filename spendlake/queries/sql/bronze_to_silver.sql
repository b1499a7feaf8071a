SELECT
    ano_e_mes_do_lancamento,
    cd_orgao_superior, nm_orgao_superior,
    cd_orgao_subordinado, nm_orgao_subordinado,
    cd_unidade_gestora, nm_unidade_gestora,
    cd_gestao, nm_gestao,
    cd_unidade_orcamentaria, nm_unidade_orcamentaria,
    cd_funcao, nm_funcao,
    cd_subfuncao, nm_subfuncao,
    cd_programa_orcamentario, nm_programa_orcamentario,
    cd_acao, nm_acao,
    cd_categoria_economica, nm_categoria_economica,
    COLUMNS('^vl_'),
    load_timestamp,
    source_file_name,
    ano,
    mes,
    TIMESTAMPTZ '2026-01-15 12:00:00+00' AS dt_processamento
FROM extracts
WHERE extract_date = '2026-01-15'
