WITH compared AS (
    SELECT
        country, quarter,
        b.urate IS NULL AS added,
        a.urate IS NULL AS removed,
        abs(a.urate - b.urate) AS rate_change,
        abs(a.urate_gap - b.urate_gap) AS gap_change,
        rate_change IS NOT NULL
            AND (gap_change > 1e-6 OR (a.urate_gap IS NULL) <> (b.urate_gap IS NULL)) AS gap_changed
    FROM (${publish_gap_table}) b FULL JOIN (${incremental_gap_refresh}) a USING (country, quarter)
)
SELECT
    country,
    count(*) FILTER (added) AS n_added,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (rate_change > 1e-6) AS n_rate_changed,
    count(*) FILTER (gap_changed) AS n_gap_changed,
    min(quarter) FILTER (gap_changed) AS first_gap_change,
    max(gap_change) AS max_gap_change
FROM compared SEMI JOIN (${winning_revisions}) USING (country)
GROUP BY country
