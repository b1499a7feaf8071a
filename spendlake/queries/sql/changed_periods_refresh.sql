WITH old_rows AS (
    SELECT [ano, mes] AS period, list_sort(list(stored_fact)) AS old FROM stored_fact GROUP BY ALL
), batch AS (
    SELECT * EXCLUDE (extract_date) FROM extract_facts WHERE extract_date = '2026-01-16'
), new_rows AS (
    SELECT [ano, mes] AS period, list_sort(list(batch)) AS new FROM batch GROUP BY ALL
)
SELECT
    period[1] AS ano,
    period[2] AS mes,
    CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'kept'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'rewritten'
    END AS outcome,
    len(coalesce(new, old)) AS n_rows
FROM (
    SELECT period, any_value(old) AS old, any_value(new) AS new
    FROM (FROM old_rows UNION ALL BY NAME FROM new_rows)
    GROUP BY period
)
