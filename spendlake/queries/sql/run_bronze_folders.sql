SELECT
    run_id,
    ref_date,
    strftime(ref_date, 'year=%Y/month=%m/day=%-d') AS folder,
    if(count(extract_date) > 0, 'found', 'missing') AS status,
    count(extract_date) AS n_rows
FROM run_days
LEFT JOIN bronze_gastos ON extract_date = ref_date
GROUP BY run_id, ref_date
