WITH raw_rows AS (FROM raw_observations)
SELECT
    country, series_id, released_at, obs_day,
    printf('%04dQ%d', year(obs_day), quarter(obs_day)) AS quarter,
    number::DOUBLE AS urate,
    status
FROM (${type_readings})
