WITH gaps AS (
    SELECT
        *,
        4 * quarter[:4]::INTEGER + quarter[6]::INTEGER AS period,
        quarter = max(quarter) OVER (PARTITION BY country) AS is_last
    FROM (${publish_gap_table})
),
high AS (
    SELECT *, period - 1 IS DISTINCT FROM lag(period) OVER w AS opens
    FROM gaps
    WHERE urate_gap >= 1 - 1e-9
    WINDOW w AS (PARTITION BY country ORDER BY period)
)
SELECT
    country, first_quarter,
    max(quarter) AS last_quarter,
    count(*) AS n_quarters,
    max(urate_gap) AS max_gap,
    sum(urate_gap) AS total_gap,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, max(if(opens, quarter, NULL)) OVER w AS first_quarter
    FROM high
    WINDOW w AS (PARTITION BY country ORDER BY period)
)
GROUP BY ALL
