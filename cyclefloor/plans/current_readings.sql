-- The observations whose latest release is a number.
SELECT *
FROM (${one_release_per_instant})
QUALIFY released_at = max(released_at) OVER (PARTITION BY country, series_id, obs_day)
    AND nanos IS NOT NULL
