SELECT
    country, series_id, obs_day,
    last(urate ORDER BY released_at) AS urate,
    max(released_at) AS released_at,
    min(released_at) AS first_released_at,
    count(*) AS n_releases
FROM (${one_release_per_instant})
GROUP BY ALL
