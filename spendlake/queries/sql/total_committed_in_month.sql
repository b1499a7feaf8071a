SELECT sum(vl_empenhado_r) AS total, count(*) AS n_rows FROM fact WHERE ano = 2025 AND mes = 11
