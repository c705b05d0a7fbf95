WITH moments AS (
    SELECT country, count(deviation) AS n, avg(deviation ** 2) AS m2, avg(deviation ** 3) AS m3
    FROM (
        SELECT country, urate_diff - avg(urate_diff) OVER (PARTITION BY country) AS deviation
        FROM (${prepare_series})
    )
    GROUP BY country
),
phases AS (
    SELECT country, phase, count(*) AS n, sum(rate_change) / sum(n_rows) AS pace
    FROM (${episode_summary})
    WHERE complete
    GROUP BY ALL
)
SELECT
    country,
    coalesce(d.n, 0) AS n_downturns,
    coalesce(r.n, 0) AS n_recoveries,
    d.pace AS downturn_pace,
    r.pace AS recovery_pace,
    if(m.n >= 3 AND m2 >= 1e-12, m3 / m2 ** 1.5, NULL) AS diff_skewness
FROM moments m
LEFT JOIN (FROM phases WHERE phase = 'downturn') d USING (country)
LEFT JOIN (FROM phases WHERE phase = 'recovery') r USING (country)
