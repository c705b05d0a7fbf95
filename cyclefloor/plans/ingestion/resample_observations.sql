SELECT
    country, grain,
    date_trunc(grain, obs_day)::DATE AS period_start,
    count(*) AS n_obs,
    count(DISTINCT series_id) AS n_series,
    sum(nanos)::DOUBLE / (count(*) * 1e9) AS urate
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM (${current_readings}))
GROUP BY ALL
