WITH reported AS (
    SELECT id_orgao, ano * 12 + mes - 1 AS month, coalesce(sum(vl_pago_r), 0) AS paid
    FROM fact
    WHERE is_valid AND id_orgao IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT id_orgao, month, coalesce(paid, 0) AS paid
    FROM (
        SELECT id_orgao, unnest(generate_series(min(month), max(month))) AS month
        FROM reported
        GROUP BY id_orgao
    )
    LEFT JOIN reported USING (id_orgao, month)
)
SELECT
    this.id_orgao,
    (this.month // 12)::INTEGER AS ano,
    (this.month % 12 + 1)::INTEGER AS mes,
    this.paid,
    max(other.paid) FILTER (other.month = this.month - 12) AS paid_year_before,
    (this.paid - paid_year_before)::DOUBLE / nullif(abs(paid_year_before), 0) AS growth,
    sum(other.paid) FILTER (other.month > this.month - 12) AS trailing_paid
FROM series AS this
JOIN series AS other
    ON other.id_orgao = this.id_orgao AND other.month BETWEEN this.month - 12 AND this.month
GROUP BY this.id_orgao, this.month, this.paid
