SELECT
    country,
    coalesce(string_agg(quarter, ', ' ORDER BY quarter) FILTER (kind = 'peak'), '') AS peaks,
    coalesce(string_agg(quarter, ', ' ORDER BY quarter) FILTER (kind = 'trough'), '') AS troughs,
    count(*) FILTER (kind = 'peak') AS n_peaks,
    count(*) FILTER (kind = 'trough') AS n_troughs
FROM (${floored_rates})
GROUP BY country
