WITH groups AS (
    SELECT
        dense_rank() OVER (ORDER BY extract_date) AS day_no,
        extract_date,
        struct_pack(ano, mes, cd_unidade_gestora, action) AS line,
        count(*) AS n,
        [
            sum(vl_pago_r), sum(vl_empenhado_r), sum(vl_liquidado_r),
            sum(vl_restos_a_pagar_inscritos_r), sum(vl_restos_a_pagar_cancelado_r),
            sum(vl_restos_a_pagar_pagos_r)
        ] AS sums
    FROM extracts
    GROUP BY extract_date, line
), changes AS (
    SELECT
        coalesce(new.day_no, old.day_no + 1) AS day_no,
        unnest(coalesce(new.line, old.line)),
        CASE WHEN old.n IS NULL THEN 'inserted' WHEN new.n IS NULL THEN 'deleted' ELSE 'updated' END
            AS change,
        coalesce(old.n, 0) AS old_rows,
        coalesce(new.n, 0) AS new_rows,
        old.sums[1] AS old_paid,
        new.sums[1] AS new_paid
    FROM groups AS old
    FULL JOIN groups AS new ON new.day_no = old.day_no + 1 AND new.line IS NOT DISTINCT FROM old.line
    WHERE (old.n, old.sums) IS DISTINCT FROM (new.n, new.sums)
)
SELECT * EXCLUDE (day_no)
FROM (SELECT DISTINCT day_no, extract_date FROM groups WHERE day_no > 1)
JOIN changes USING (day_no)
