-- A run on a missing day writes the silver of the last day found once more.
WITH writes AS (
    SELECT
        started_at,
        max(ref_date) FILTER (ref_date IN (SELECT extract_date FROM bronze_gastos))
            OVER (ORDER BY started_at, run_id) AS extract_date
    FROM run_days
), last_writes AS (
    SELECT extract_date, max(started_at) AS dt_carga FROM writes GROUP BY ALL
)
SELECT * EXCLUDE (extract_date)
FROM extract_facts
JOIN last_writes USING (extract_date)
QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY ano, mes)
