-- The records of the loadable files under the source columns.
SELECT * EXCLUDE (file_path, record_no), file_path AS source_file_name
FROM (
    SELECT file_path, record_no, clean_name, value
    FROM csv_cells
    JOIN csv_layouts USING (file_path)
    WHERE is_loadable
) PIVOT (any_value(value) FOR clean_name IN (
    'ano_e_mes_do_lancamento', 'codigo_orgao_superior', 'nome_orgao_superior',
    'codigo_orgao_subordinado', 'nome_orgao_subordinado', 'codigo_unidade_gestora',
    'nome_unidade_gestora', 'codigo_gestao', 'nome_gestao', 'codigo_unidade_orcamentaria',
    'nome_unidade_orcamentaria', 'codigo_funcao', 'nome_funcao', 'codigo_subfuncao',
    'nome_subfuncao', 'codigo_programa_orcamentario', 'nome_programa_orcamentario',
    'codigo_acao', 'nome_acao', 'codigo_categoria_economica', 'nome_categoria_economica',
    'valor_empenhado_r', 'valor_liquidado_r', 'valor_pago_r',
    'valor_restos_a_pagar_inscritos_r', 'valor_restos_a_pagar_cancelado_r',
    'valor_restos_a_pagar_pagos_r'
))
