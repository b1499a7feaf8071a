SELECT
    ano,
    id_orgao,
    coalesce(sum(vl_empenhado_r), 0) AS committed,
    coalesce(sum(vl_liquidado_r), 0) AS liquidated,
    coalesce(sum(vl_pago_r), 0) AS paid,
    liquidated::DOUBLE / nullif(committed, 0) AS liquidation_rate,
    paid::DOUBLE / nullif(liquidated, 0) AS payment_rate
FROM fact
WHERE is_valid
GROUP BY ano, id_orgao
