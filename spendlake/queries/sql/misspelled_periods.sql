WITH guesses AS (
    SELECT
        is_valid,
        vl_pago_r,
        trim(ano_e_mes_do_lancamento, ' ') AS text,
        CASE
            WHEN is_valid THEN [ano, mes]
            WHEN text ~ '[0-9]{6}' THEN [text[1:4], text[5:6]]::INTEGER[]
            WHEN text ~ '[0-9]{4}-[0-9]{1,2}' THEN string_split(text, '-')::INTEGER[]
            WHEN text ~ '[0-9]{1,2}/[0-9]{4}' THEN list_reverse(string_split(text, '/'))::INTEGER[]
        END AS meant
    FROM silver
)
SELECT
    meant[1] AS ano,
    meant[2] AS mes,
    coalesce(sum(vl_pago_r) FILTER (is_valid), 0) AS counted_paid,
    count(*) FILTER (NOT is_valid) AS missed_rows,
    coalesce(sum(vl_pago_r) FILTER (NOT is_valid), 0) AS missed_paid
FROM guesses
WHERE ano BETWEEN 1000 AND 9999 AND mes BETWEEN 1 AND 12
GROUP BY ALL
HAVING missed_rows > 0
