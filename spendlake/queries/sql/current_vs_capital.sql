SELECT
    ano,
    cd_orgao_superior,
    coalesce(sum(vl_pago_r) FILTER (cd_categoria_economica = 3), 0) AS current_paid,
    coalesce(sum(vl_pago_r) FILTER (cd_categoria_economica = 4), 0) AS capital_paid,
    coalesce(sum(vl_pago_r), 0) - current_paid - capital_paid AS other_paid,
    capital_paid::DOUBLE / nullif(sum(vl_pago_r), 0) AS capital_share
FROM silver
WHERE is_valid
GROUP BY ano, cd_orgao_superior
