-- The fact after the extracts of 13 and 15 January.
SELECT * EXCLUDE (extract_date)
FROM extract_facts
WHERE extract_date IN ('2026-01-13', '2026-01-15')
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY ano, mes)
