WITH series_rows AS (
    SELECT country, pos, multiplier, {'of': country, 'under': multiplier} AS series, urate AS level
    FROM (
        SELECT * REPLACE (unnest([0.25, 0.5, 0.75, 1, 1.25, 1.5, 2]::DOUBLE[]) AS multiplier)
        FROM (${prepare_series})
    )
)
SELECT
    country, multiplier,
    sum(is_peak)::BIGINT AS n_peaks,
    sum(is_trough)::BIGINT AS n_troughs,
    avg(gap) AS mean_gap,
    max(gap) AS max_gap,
    last(gap ORDER BY pos) AS last_gap
FROM (${fit_floor})
GROUP BY ALL
