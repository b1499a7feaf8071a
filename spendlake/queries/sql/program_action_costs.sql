SELECT
    *,
    (rank() OVER (PARTITION BY ano, cd_programa_orcamentario ORDER BY cash_out DESC))::INTEGER
        AS cost_rank
FROM (
    SELECT
        ano,
        cd_programa_orcamentario,
        action,
        coalesce(sum(vl_empenhado_r), 0) AS committed,
        coalesce(sum(vl_pago_r), 0) + coalesce(sum(vl_restos_a_pagar_pagos_r), 0) AS cash_out,
        count(DISTINCT cd_unidade_gestora) AS n_units
    FROM silver
    WHERE is_valid
    GROUP BY ALL
)
