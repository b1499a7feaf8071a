WITH sides AS (
    SELECT
        ano,
        mes,
        id_orgao,
        extract_date IS NOT NULL AS is_silver,
        count(*) AS n,
        [
            sum(vl_pago_r), sum(vl_empenhado_r), sum(vl_liquidado_r),
            sum(vl_restos_a_pagar_inscritos_r), sum(vl_restos_a_pagar_cancelado_r),
            sum(vl_restos_a_pagar_pagos_r)
        ] AS sums
    FROM (
        (SELECT * FROM extract_facts WHERE extract_date = '2026-01-16')
        UNION ALL BY NAME
        (SELECT * FROM stored_fact)
    )
    GROUP BY ALL
)
SELECT
    ano,
    mes,
    id_orgao,
    coalesce(max(n) FILTER (is_silver), 0) AS silver_rows,
    coalesce(max(n) FILTER (NOT is_silver), 0) AS gold_rows,
    max(sums[1]) FILTER (is_silver) AS silver_paid,
    max(sums[1]) FILTER (NOT is_silver) AS gold_paid,
    CASE
        WHEN gold_rows = 0 THEN 'only_silver'
        WHEN silver_rows = 0 THEN 'only_gold'
        WHEN count(DISTINCT (n, sums)) = 1 THEN 'match'
        ELSE 'differs'
    END AS status
FROM sides
GROUP BY ano, mes, id_orgao
