WITH readings AS (
    FROM monthly_unadjusted UNPIVOT (level FOR measure IN (urate, youth_urate))
    WHERE isfinite(level)
),
departures AS (
    SELECT country, measure, month(month_start) AS season, avg(level - trend) AS raw_factor
    FROM (${centred_trend})
    GROUP BY ALL
),
factors AS (
    SELECT *, raw_factor - avg(raw_factor) OVER w AS factor
    FROM departures
    WINDOW w AS (PARTITION BY country, measure)
    QUALIFY count(*) OVER w = 12
),
adjusted AS (
    SELECT country, measure, month_start, level - factor AS level
    FROM (SELECT *, month(month_start) AS season FROM readings)
    JOIN factors USING (country, measure, season)
)
SELECT
    country, month_start,
    max(level) FILTER (measure = 'urate') AS urate_sa,
    max(level) FILTER (measure = 'youth_urate') AS youth_urate_sa
FROM monthly_unadjusted LEFT JOIN adjusted USING (country, month_start)
GROUP BY ALL
