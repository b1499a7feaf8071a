WITH RECURSIVE links AS (
    SELECT DISTINCT a.code AS one, b.code AS other
    FROM unit_names AS a
    JOIN unit_names AS b USING (name)
    WHERE a.code > 0 AND b.code > 0
), reach(code, reached) AS (
    SELECT code, code FROM unit_names WHERE code > 0
    UNION
    SELECT code, other FROM reach JOIN links ON one = reached
)
SELECT
    cd_unidade_gestora,
    lineage_id,
    count(*) OVER lineage AS n_codes,
    sum(coalesce(sum(vl_pago_r), 0)) OVER lineage AS lineage_paid
FROM silver
JOIN (SELECT code, min(reached) AS lineage_id FROM reach GROUP BY code) ON code = cd_unidade_gestora
GROUP BY cd_unidade_gestora, lineage_id
WINDOW lineage AS (PARTITION BY lineage_id)
