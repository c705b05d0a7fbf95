WITH all_rows AS (
    SELECT * REPLACE (if(isfinite(level) AND level > 0, level, NULL) AS level)
    FROM monthly_unadjusted UNPIVOT INCLUDE NULLS (level FOR measure IN (urate, youth_urate))
),
readings AS (FROM all_rows WHERE level IS NOT NULL),
trends AS (${centred_trend}),
departures AS (
    SELECT country, measure, month(month_start) AS season, avg(level / trend) AS raw_factor
    FROM trends
    GROUP BY ALL
),
factors AS (
    SELECT *, raw_factor / avg(raw_factor) OVER w AS factor
    FROM departures
    WINDOW w AS (PARTITION BY country, measure)
    QUALIFY count(*) OVER w = 12
)
SELECT country, measure, month_start, trend, factor, r.level / factor AS adjusted
FROM (SELECT *, month(month_start) AS season FROM all_rows) r
LEFT JOIN trends USING (country, measure, month_start)
LEFT JOIN factors USING (country, measure, season)
