WITH fits AS (
    SELECT
        country, n_anchors,
        count(*) AS n_rows,
        count(kind) = 0 AS single_episode,
        list(pos ORDER BY pos) FILTER (is_peak = 1) AS x,
        list(urate ORDER BY pos) FILTER (is_peak = 1) AS v,
        count(*) FILTER (curve - urate > 1e-9) AS n_capped,
        count(*) FILTER (curve < -1e-9) AS n_negative
    FROM (${floored_rates})
    GROUP BY country, n_anchors
)
SELECT
    country, n_rows, n_anchors,
    ['none', 'constant', 'linear', 'quadratic'][least(n_anchors, 3) + 1] AS method,
    single_episode,
    if(n_anchors = 1, 0, (v[2] - v[1]) / (x[2] - x[1])) AS head_slope,
    if(n_anchors = 1, 0, (v[-1] - v[-2]) / (x[-1] - x[-2])) AS tail_slope,
    coalesce(x[1] + n_rows - 1 - x[-1], 0) AS n_extended,
    n_capped, n_negative
FROM fits
