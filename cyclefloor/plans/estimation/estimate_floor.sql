SELECT
    country, quarter, pos, urate, is_peak, is_trough, episode, cycle,
    avg(urate_diff) OVER (PARTITION BY country, episode) AS pace,
    floor AS urate_floor,
    gap AS urate_gap
FROM (${floored_rates})
