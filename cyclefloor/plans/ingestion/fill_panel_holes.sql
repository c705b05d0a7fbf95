WITH known AS (
    SELECT country, urate, 4 * quarter[:4]::BIGINT + quarter[6]::BIGINT - 1 AS period
    FROM urate_quarterly
),
calendar AS (
    SELECT country, unnest(generate_series(min(period), max(period))) AS period
    FROM known
    GROUP BY country
)
SELECT
    c.country,
    printf('%04dQ%d', c.period // 4, c.period % 4 + 1) AS quarter,
    a.urate + (b.urate - a.urate) * (c.period - a.period) / greatest(b.period - a.period, 1)
        AS urate,
    a.period <> c.period AS filled
FROM calendar c
ASOF JOIN known a ON a.country = c.country AND c.period >= a.period
ASOF JOIN known b ON b.country = c.country AND c.period <= b.period
