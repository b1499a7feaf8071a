SELECT *, avg(abs(observed - expected)) OVER (PARTITION BY id_orgao) AS mean_deviation
FROM (
    SELECT
        id_orgao,
        digit::INTEGER AS digit,
        count(*) FILTER (regexp_extract(vl_pago_r::VARCHAR, '[1-9]') = digit::VARCHAR) AS n_rows,
        n_rows / count(*) AS observed,
        log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM fact)
    WHERE id_orgao IS NOT NULL AND vl_pago_r > 0
    GROUP BY id_orgao, digit
)
