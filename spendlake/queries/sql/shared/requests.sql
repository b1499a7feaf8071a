SELECT DISTINCT
    request_id,
    session_id,
    requested_at,
    nullif(trim(list_filter(parameters, lambda p: p.name = 'query')[1].value, E' \t\r\n'), '')
        AS statement
FROM agent_requests
