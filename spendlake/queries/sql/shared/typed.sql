-- The rows of `raw` with their typed columns added.
SELECT *, coalesce(ano BETWEEN 1000 AND 9999 AND mes BETWEEN 1 AND 12, false) AS is_valid
FROM (
    SELECT * RENAME (cd_year AS ano, cd_month AS mes)
    FROM (
        SELECT
            *,
            try_cast(regexp_extract(COLUMNS('^codigo_(.*)'), '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1)
                AS INTEGER) AS 'cd_\1',
            COLUMNS('^nome_(.*)') AS 'nm_\1',
            try_cast(regexp_extract(
                translate(replace(COLUMNS('^valor_(.*)'), 'R$', ''), ',.', '.'),
                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
                AS DECIMAL(18, 2)) AS 'vl_\1',
            nullif(upper(trim(codigo_acao, ' ')), '') AS action
        FROM (
            SELECT
                *,
                string_split(ano_e_mes_do_lancamento, '/')[1] AS codigo_year,
                string_split(ano_e_mes_do_lancamento, '/')[2] AS codigo_month
            FROM raw
        )
    )
)
