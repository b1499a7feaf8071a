-- Each month's cents are an interval; a commitment and a payment share their intervals' overlap.
WITH months AS (
    SELECT
        cd_unidade_gestora,
        action,
        ano,
        mes,
        sum(greatest(vl_empenhado_r, 0)) AS committed,
        sum(greatest(vl_pago_r, 0)) AS paid,
        sum(committed) OVER so_far AS committed_so_far,
        sum(paid) OVER so_far AS paid_so_far
    FROM budget_lines
    GROUP BY cd_unidade_gestora, action, ano, mes
    WINDOW so_far AS (PARTITION BY cd_unidade_gestora, action, ano ORDER BY mes)
), pairs AS (
    SELECT
        cd_unidade_gestora,
        ano,
        p.mes - c.mes AS lag_months,
        least(c.committed_so_far, p.paid_so_far)
            - greatest(c.committed_so_far - c.committed, p.paid_so_far - p.paid) AS shared
    FROM months AS c
    JOIN months AS p USING (cd_unidade_gestora, action, ano)
)
SELECT cd_unidade_gestora, ano, lag_months, sum(shared) AS amount
FROM pairs
WHERE shared > 0
GROUP BY ALL
