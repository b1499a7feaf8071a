SELECT
    concat_ws(
        ',',
        if(grouping(ano) = 0, 'ano', NULL),
        if(grouping(mes) = 0, 'mes', NULL),
        if(grouping(id_orgao) = 0, 'id_orgao', NULL),
        if(grouping(id_gestao) = 0, 'id_gestao', NULL)
    ) AS grouped_by,
    ano,
    mes,
    id_orgao,
    id_gestao,
    count(*) AS n_rows,
    sum(COLUMNS('^vl_'))
FROM fact
GROUP BY CUBE (ano, mes, id_orgao, id_gestao)
HAVING n_rows > 0
