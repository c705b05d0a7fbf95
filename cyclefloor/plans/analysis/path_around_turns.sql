WITH rates AS (${floored_rates})
SELECT
    t.kind,
    r.period - t.period AS offset_quarters,
    count(*) AS n_pairs,
    avg(r.urate - t.urate) AS mean_change,
    median(r.urate - t.urate) AS median_change,
    avg(r.gap) AS mean_gap
FROM rates t JOIN rates r ON r.country = t.country AND r.period - t.period BETWEEN -8 AND 20
WHERE t.kind IS NOT NULL
GROUP BY ALL
