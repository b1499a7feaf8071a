SELECT *, 2026 AS year, 1 AS month, 15 AS day FROM stg_gastos
