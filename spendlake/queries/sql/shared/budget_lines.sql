SELECT * FROM silver WHERE is_valid AND cd_unidade_gestora IS NOT NULL AND action IS NOT NULL
