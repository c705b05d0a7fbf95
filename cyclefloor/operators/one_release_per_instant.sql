-- The value of each observation at each instant at which it was released.
WITH raw_rows AS (FROM raw_observations)
SELECT country, series_id, obs_day, released_at, max(nanos) AS nanos, max(number::DOUBLE) AS urate
FROM (${type_readings})
WHERE status IN ('ok', 'missing')
GROUP BY ALL
