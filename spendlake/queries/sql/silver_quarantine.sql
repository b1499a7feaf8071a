SELECT
    load_timestamp,
    source_file_name,
    ano_e_mes_do_lancamento,
    codigo_orgao_superior,
    codigo_unidade_gestora,
    valor_pago_r,
    NOT is_valid AS bad_period,
    coalesce(cd_orgao_superior, 0) < 1 OR coalesce(cd_unidade_gestora, 0) < 1 AS bad_key,
    n_texts > n_amounts AS bad_amount
FROM (
    SELECT
        *,
        list_count([*COLUMNS('^valor_')]) AS n_texts,
        list_count([*COLUMNS('^vl_')]) AS n_amounts
    FROM silver
)
WHERE bad_period OR bad_key OR bad_amount
