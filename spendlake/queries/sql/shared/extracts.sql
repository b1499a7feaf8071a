SELECT * FROM typed(bronze_gastos)
