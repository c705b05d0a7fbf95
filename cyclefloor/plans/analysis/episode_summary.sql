WITH rates AS (${floored_rates})
SELECT
    r.country, r.episode,
    if(r.episode = 0, 'initial', if(r.episode % 2 = 1, 'downturn', 'recovery')) AS phase,
    min(r.quarter) AS first_quarter,
    max(r.quarter) AS last_quarter,
    count(*) AS n_rows,
    avg(r.urate_diff) AS pace,
    last(r.urate - turn.urate ORDER BY r.pos) AS rate_change,
    r.episode > 0 AND count(r.kind) > 0 AS complete
FROM rates r
LEFT JOIN (FROM rates WHERE kind IS NOT NULL) turn
    ON turn.country = r.country AND turn.episode = r.episode - 1
GROUP BY r.country, r.episode
