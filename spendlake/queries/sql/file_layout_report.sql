SELECT
    file_path,
    period_column,
    has_clash,
    len(list_filter(silver_names, lambda name: name[:3] = 'vl_'))::INTEGER AS n_measures,
    len(list_filter(
        ['orgao_superior', 'gestao', 'unidade_gestora', 'unidade_orcamentaria'],
        lambda name: list_has_all(silver_names, ['cd_' || name, 'nm_' || name])
    ))::INTEGER AS n_dimensions
FROM csv_layouts
