SELECT sum(vl_pago_r) AS total, count(*) AS n_rows FROM fact WHERE ano = 2025
