WITH rates AS (${floored_rates})
SELECT
    t.country, t.quarter AS trough_quarter, p.quarter AS peak_quarter, p.urate AS peak_rate,
    min(r.quarter) FILTER (r.urate <= p.urate) AS recovered_quarter,
    bool_or(r.urate <= p.urate) AS recovered,
    coalesce(min(r.period - t.period) FILTER (r.urate <= p.urate), max(r.period - t.period))
        AS n_quarters
FROM rates t
JOIN rates p ON p.country = t.country AND p.cycle = t.cycle - 1 AND p.kind = 'peak'
JOIN rates r ON r.country = t.country AND r.pos > t.pos
WHERE t.kind = 'trough'
GROUP BY ALL
