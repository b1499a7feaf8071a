WITH reversals AS (
    SELECT cd_unidade_gestora, action, ano, mes, -vl_empenhado_r AS amount, count(*) AS n_rows
    FROM budget_lines
    WHERE vl_empenhado_r < 0
    GROUP BY ALL
), traced AS (
    SELECT
        *,
        (
            SELECT max(make_date(line.ano, line.mes, 1))
            FROM budget_lines AS line
            WHERE line.cd_unidade_gestora = reversals.cd_unidade_gestora
                AND line.action = reversals.action
                AND line.vl_empenhado_r = amount
                AND [line.ano, line.mes] <= [reversals.ano, reversals.mes]
        ) AS committed_in
    FROM reversals
)
SELECT *, date_diff('month', committed_in, make_date(ano, mes, 1))::INTEGER AS months_between
FROM traced
