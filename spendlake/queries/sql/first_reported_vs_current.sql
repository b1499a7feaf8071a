WITH loads AS (
    SELECT DISTINCT source_file_name AS file, load_timestamp AS loaded FROM stg_gastos
), judged AS (
    SELECT
        *,
        (SELECT max(loaded) FROM loads WHERE file = source_file_name) AS latest,
        (
            SELECT max(loaded)
            FROM loads
            WHERE file = source_file_name AND epoch_us(loaded) < epoch_us(cut_off)
        ) AS latest_then
    FROM (SELECT *, make_date(ano, mes, 1) + INTERVAL 2 MONTH AS cut_off FROM silver WHERE is_valid)
)
SELECT
    ano,
    mes,
    cd_orgao_superior,
    coalesce(sum(vl_pago_r) FILTER (load_timestamp = latest_then), 0) AS first_paid,
    coalesce(sum(vl_pago_r) FILTER (load_timestamp = latest), 0) AS current_paid,
    current_paid - first_paid AS revision
FROM judged
GROUP BY ano, mes, cd_orgao_superior
