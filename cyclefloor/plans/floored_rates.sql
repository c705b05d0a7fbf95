-- Everything that the estimator says about the stored panel; period numbers the quarters.
WITH series_rows AS (
    SELECT
        *, country AS series, urate AS level,
        (4 * year(quarter_start) + quarter(quarter_start) - 1)::INTEGER AS period
    FROM (${prepare_series})
)
SELECT *, CASE WHEN is_peak = 1 THEN 'peak' WHEN is_trough = 1 THEN 'trough' END AS kind
FROM (${fit_floor})
