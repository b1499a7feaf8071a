-- One row per silver row and typed column, with the text that the value was read from.
SELECT unnest([
    ('cd_orgao_superior', codigo_orgao_superior, cd_orgao_superior),
    ('cd_orgao_subordinado', codigo_orgao_subordinado, cd_orgao_subordinado),
    ('cd_unidade_gestora', codigo_unidade_gestora, cd_unidade_gestora),
    ('cd_gestao', codigo_gestao, cd_gestao),
    ('cd_unidade_orcamentaria', codigo_unidade_orcamentaria, cd_unidade_orcamentaria),
    ('cd_funcao', codigo_funcao, cd_funcao),
    ('cd_subfuncao', codigo_subfuncao, cd_subfuncao),
    ('cd_programa_orcamentario', codigo_programa_orcamentario, cd_programa_orcamentario),
    ('cd_acao', codigo_acao, cd_acao),
    ('cd_categoria_economica', codigo_categoria_economica, cd_categoria_economica),
    ('vl_empenhado_r', valor_empenhado_r, vl_empenhado_r),
    ('vl_liquidado_r', valor_liquidado_r, vl_liquidado_r),
    ('vl_pago_r', valor_pago_r, vl_pago_r),
    ('vl_restos_a_pagar_inscritos_r', valor_restos_a_pagar_inscritos_r,
        vl_restos_a_pagar_inscritos_r),
    ('vl_restos_a_pagar_cancelado_r', valor_restos_a_pagar_cancelado_r,
        vl_restos_a_pagar_cancelado_r),
    ('vl_restos_a_pagar_pagos_r', valor_restos_a_pagar_pagos_r,
        vl_restos_a_pagar_pagos_r),
    ('ano', ano_e_mes_do_lancamento, ano),
    ('mes', ano_e_mes_do_lancamento, mes)
]::STRUCT(column_name VARCHAR, raw VARCHAR, value DECIMAL(18, 2))[], recursive := true)
FROM silver
