SELECT DISTINCT
    cd_unidade_gestora AS code,
    nullif(trim(regexp_replace(strip_accents(lower(nm_unidade_gestora)), ' +', ' ', 'g'), ' '), '') AS name
FROM silver
