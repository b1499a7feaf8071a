WITH months AS (
    SELECT
        cd_unidade_gestora,
        action,
        ano,
        mes,
        sum(coalesce(sum(vl_empenhado_r), 0)) OVER so_far AS committed,
        sum(coalesce(sum(vl_liquidado_r), 0)) OVER so_far AS liquidated,
        sum(coalesce(sum(vl_pago_r), 0)) OVER so_far AS paid
    FROM budget_lines
    GROUP BY cd_unidade_gestora, action, ano, mes
    WINDOW so_far AS (PARTITION BY cd_unidade_gestora, action, ano ORDER BY mes)
)
SELECT
    cd_unidade_gestora,
    action,
    ano,
    rule,
    min(mes) AS first_mes,
    count(*)::INTEGER AS n_months,
    max(excess) AS max_excess
FROM (
    SELECT *, 'paid_over_liquidated' AS rule, paid - liquidated AS excess FROM months
    UNION ALL
    SELECT *, 'liquidated_over_committed', liquidated - committed FROM months
)
WHERE excess > 0
GROUP BY ALL
