SELECT
    country,
    printf('%04dQ%d', year(obs_day), quarter(obs_day)) AS quarter,
    count(*) AS n_obs,
    sum(nanos)::DOUBLE / (count(*) * 1e9) AS urate
FROM (${current_readings})
GROUP BY ALL
