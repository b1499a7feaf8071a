-- Four decimals hold the medians of cents, and the medians of distances from those, exactly.
WITH months AS (
    SELECT cd_unidade_gestora, action, ano, mes, sum(vl_pago_r) AS paid
    FROM budget_lines
    WHERE vl_pago_r IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(paid::DECIMAL(34, 4)) OVER line AS median_paid
    FROM months
    WINDOW line AS (PARTITION BY cd_unidade_gestora, action)
    QUALIFY count(*) OVER line >= 12
), spread AS (
    SELECT *, median(abs(paid - median_paid)) OVER (PARTITION BY cd_unidade_gestora, action) AS mad
    FROM centred
)
SELECT * REPLACE (median_paid::DOUBLE AS median_paid, mad::DOUBLE AS mad)
FROM spread
WHERE mad > 0 AND abs(paid - median_paid) > 10 * mad
