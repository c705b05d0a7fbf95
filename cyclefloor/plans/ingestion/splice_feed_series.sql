WITH series_rates AS (
    SELECT
        country, series_id,
        printf('%04dQ%d', year(obs_day), quarter(obs_day)) AS quarter,
        sum(nanos)::DOUBLE / (count(*) * 1e9) AS rate
    FROM (${current_readings})
    GROUP BY ALL
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY quarter) AS pos FROM series_rates
),
means AS (
    SELECT
        country, a.quarter,
        count(*) AS n_series, count(b.rate) AS n_linked,
        avg(a.rate) AS plain_rate, avg(a.rate - b.rate) AS rate_change
    FROM numbered a
    LEFT JOIN (SELECT * REPLACE (pos + 1 AS pos) FROM numbered) b USING (country, series_id, pos)
    GROUP BY ALL
),
changes AS (
    SELECT * REPLACE (coalesce(rate_change, plain_rate - lag(plain_rate) OVER w) AS rate_change)
    FROM means
    WINDOW w AS (PARTITION BY country ORDER BY quarter)
)
SELECT
    *,
    first(plain_rate) OVER w
        - coalesce(sum(rate_change) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS urate
FROM changes
WINDOW w AS (PARTITION BY country ORDER BY quarter DESC)
