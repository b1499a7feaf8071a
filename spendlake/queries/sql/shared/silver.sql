SELECT * FROM typed(stg_gastos)
