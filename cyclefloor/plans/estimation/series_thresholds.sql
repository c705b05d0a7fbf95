SELECT
    country, count(*) AS n_rows, multiplier,
    stddev_samp(urate) AS urate_sd,
    multiplier * stddev_samp(urate) AS threshold
FROM (${prepare_series})
GROUP BY country, multiplier
