SELECT * EXCLUDE (is_valid), TIMESTAMPTZ '2026-01-15 12:00:00+00' AS dt_carga FROM fact
