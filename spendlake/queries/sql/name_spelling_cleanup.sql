SELECT
    * EXCLUDE (folded),
    first(nome) OVER (PARTITION BY dimension, id, folded ORDER BY n_rows DESC, nome) AS canonical
FROM (
    SELECT
        dimension,
        id,
        nome,
        count(*) AS n_rows,
        trim(regexp_replace(strip_accents(lower(nome)), ' +', ' ', 'g'), ' ') AS folded
    FROM members
    GROUP BY dimension, id, nome
)
WHERE id IS NOT NULL AND folded <> ''
