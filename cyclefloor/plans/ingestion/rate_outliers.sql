WITH neighbourhoods AS (
    SELECT *, list(nanos::DOUBLE) OVER w AS nearby
    FROM (${current_readings})
    WINDOW w AS (
        PARTITION BY country, series_id ORDER BY obs_day ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
    )
),
described AS (
    SELECT *, list_median(nearby) AS middle, list_mad(nearby) AS spread
    FROM neighbourhoods
    WHERE len(nearby) >= 7
)
SELECT
    country, series_id, obs_day, urate,
    middle / 1e9 AS local_median,
    spread / 1e9 AS local_spread
FROM described
WHERE abs(nanos - middle) > greatest(2e9, 6 * spread)
