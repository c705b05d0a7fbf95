WITH raw_rows AS (${flatten_payloads})
SELECT
    country,
    printf('%04dQ%d', year(obs_day), quarter(obs_day)) AS quarter,
    sum(nanos)::DOUBLE / (count(*) * 1e9) AS urate
FROM (${type_readings})
WHERE status = 'ok'
GROUP BY ALL
