WITH flagged_rows AS (
    SELECT
        series, quarter, pos, level, urate_diff, is_trough,
        lead(is_peak, 1, 0) OVER (PARTITION BY series ORDER BY pos) AS is_peak,
        floor AS urate_floor
    FROM (${floored_rates})
)
SELECT
    series AS country, quarter, level AS urate,
    is_peak AS is_peak_lb, is_trough AS is_trough_lb, episode AS episode_lb, cycle AS cycle_lb,
    avg(urate_diff) OVER (PARTITION BY series, episode) AS pace_lb,
    floor AS urate_floor_lb,
    urate_floor
FROM (${floor_through_peaks})
