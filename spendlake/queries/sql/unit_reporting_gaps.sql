SELECT
    id_unidade_gestora,
    (lag(month) OVER unit + INTERVAL 1 MONTH)::DATE AS gap_start,
    (month - INTERVAL 1 MONTH)::DATE AS gap_end,
    date_diff('month', gap_start, month)::INTEGER AS n_months
FROM (
    SELECT DISTINCT id_unidade_gestora, make_date(ano, mes, 1) AS month
    FROM fact
    WHERE is_valid AND id_unidade_gestora IS NOT NULL
)
WINDOW unit AS (PARTITION BY id_unidade_gestora ORDER BY month)
QUALIFY n_months > 0
