WITH items AS (
    SELECT
        cd_unidade_gestora,
        action,
        ano,
        mes,
        sum(vl_pago_r) AS paid,
        (100 * sum(paid) OVER (ORDER BY cd_unidade_gestora, action, ano, mes))::HUGEINT AS last_cent
    FROM budget_lines
    WHERE vl_pago_r > 0
    GROUP BY cd_unidade_gestora, action, ano, mes
), draws AS (
    SELECT ((2 * k - 1) * (SELECT max(last_cent) FROM items) + 999) // 1000 AS cent
    FROM range(1, 501) AS each(k)
)
SELECT cd_unidade_gestora, action, ano, mes, paid, count(*)::INTEGER AS n_hits
FROM draws
ASOF JOIN items ON cent <= last_cent
GROUP BY ALL
