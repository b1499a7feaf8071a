WITH years AS (
    SELECT
        ano,
        id_unidade_orcamentaria,
        coalesce(sum(vl_restos_a_pagar_inscritos_r), 0) AS listed,
        coalesce(sum(vl_restos_a_pagar_cancelado_r), 0) AS cancelled,
        coalesce(sum(vl_restos_a_pagar_pagos_r), 0) AS settled,
        listed - cancelled - settled AS balance,
        coalesce(sum(vl_empenhado_r), 0) - coalesce(sum(vl_pago_r), 0) AS unpaid
    FROM fact
    WHERE is_valid AND id_unidade_orcamentaria IS NOT NULL
    GROUP BY ano, id_unidade_orcamentaria
)
SELECT years.* EXCLUDE (unpaid), prior.unpaid AS prior_unpaid
FROM years
LEFT JOIN years AS prior
    ON prior.id_unidade_orcamentaria = years.id_unidade_orcamentaria AND prior.ano = years.ano - 1
