WITH classified AS (
    SELECT
        unnest([
            'orgao_subordinado', 'funcao', 'subfuncao', 'programa_orcamentario',
            'categoria_economica', 'acao'
        ]) AS dimension,
        unnest([
            cd_orgao_subordinado, cd_funcao, cd_subfuncao, cd_programa_orcamentario,
            cd_categoria_economica
        ]::VARCHAR[] || [action]) AS code,
        unnest([
            nm_orgao_subordinado, nm_funcao, nm_subfuncao, nm_programa_orcamentario,
            nm_categoria_economica, nm_acao
        ]) AS nome
    FROM silver
)
SELECT
    dimension,
    code,
    first(nome ORDER BY n DESC, nome) FILTER (nome IS NOT NULL) AS nome,
    sum(n)::BIGINT AS n_rows
FROM (SELECT *, count(*) AS n FROM classified WHERE code IS NOT NULL GROUP BY ALL)
GROUP BY dimension, code
