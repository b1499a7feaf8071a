SELECT
    id_orgao,
    ano,
    mes,
    coalesce('R$ ' || regexp_replace(
        reverse(regexp_replace(
            reverse(replace(COLUMNS('_text$')::VARCHAR, '.', ',')), '([0-9]{3})', '\1.', 'g')),
        '^(-?)\.', '\1'
    ), '')
FROM (
    SELECT id_orgao, ano, mes, sum(vl_empenhado_r) AS committed_text, sum(vl_pago_r) AS paid_text
    FROM fact
    WHERE is_valid
    GROUP BY ALL
)
