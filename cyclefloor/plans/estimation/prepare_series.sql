WITH differenced AS (
    SELECT *, urate - lag(urate) OVER (PARTITION BY country ORDER BY quarter) AS urate_diff
    FROM urate_quarterly
)
SELECT
    country, quarter,
    make_date(quarter[:4]::INTEGER, 3 * quarter[6]::INTEGER - 2, 1) AS quarter_start,
    row_number() OVER (PARTITION BY country ORDER BY quarter) - 1 AS pos,
    urate, urate_diff, multiplier
FROM differenced JOIN (${load_parameters}) USING (country)
WHERE status = 'valid' AND quarter >= coalesce(start_quarter, '')
