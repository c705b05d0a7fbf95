WITH steps AS (
    SELECT
        *,
        period - lag(period, 1, period - 1) OVER (PARTITION BY country ORDER BY period) AS step
    FROM (SELECT *, 4 * quarter[:4]::BIGINT + quarter[6]::BIGINT AS period FROM urate_quarterly)
)
SELECT
    country,
    min(quarter) AS first_quarter,
    max(quarter) AS last_quarter,
    count(*) AS n_rows,
    max(period) - min(period) + 1 - count(*) AS n_missing,
    max(step) - 1 AS longest_hole,
    (SELECT max(period) FROM steps) - max(period) AS quarters_behind,
    count(DISTINCT urate) = 1 AS is_constant
FROM steps
GROUP BY country
