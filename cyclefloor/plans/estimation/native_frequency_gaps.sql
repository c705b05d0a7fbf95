WITH series_rows AS (
    SELECT
        country, series_id, obs_day, multiplier, [country, series_id] AS series, urate AS level,
        row_number() OVER (PARTITION BY country, series_id ORDER BY obs_day) - 1 AS pos
    FROM (${current_readings}) JOIN (${load_parameters}) USING (country)
    WHERE status = 'valid' AND obs_day >= coalesce(start_date, obs_day)
)
SELECT
    country, series_id, obs_day, pos, level AS urate, is_peak, is_trough,
    floor AS urate_floor, gap AS urate_gap
FROM (${fit_floor})
