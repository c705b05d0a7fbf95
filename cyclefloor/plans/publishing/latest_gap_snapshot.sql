WITH gaps AS (FROM (${publish_gap_table}) WHERE urate_gap IS NOT NULL),
newest AS (FROM gaps QUALIFY quarter = max(quarter) OVER (PARTITION BY country))
SELECT
    country, n.quarter, n.urate, n.urate_ceiling, n.urate_gap,
    max(n.urate_gap - g.urate_gap)
        FILTER (g.quarter = printf('%04d%s', n.quarter[:4]::INTEGER - 1, n.quarter[5:]))
        AS gap_change_year,
    avg((g.urate_gap <= n.urate_gap + 1e-9)::INTEGER) AS history_share,
    max(g.quarter) FILTER (g.urate_peak + g.urate_trough > 0) AS last_turn_quarter,
    if(sum(g.urate_peak) > sum(g.urate_trough), 'downturn', 'recovery') AS phase
FROM newest n JOIN gaps g USING (country)
GROUP BY ALL
