WITH pauses AS (
    SELECT *, epoch_us(requested_at) - epoch_us(lag(requested_at) OVER calls) AS pause
    FROM requests
    WHERE session_id IS NOT NULL
    WINDOW calls AS (PARTITION BY session_id ORDER BY requested_at)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600e6) OVER calls AS conversation
    FROM pauses
    WINDOW calls AS (PARTITION BY session_id ORDER BY requested_at)
)
SELECT
    session_id,
    min(requested_at) AS started_at,
    max(requested_at) AS ended_at,
    count(*) AS n_requests,
    count(*) - count(statement) AS n_without_sql
FROM numbered
GROUP BY session_id, conversation
