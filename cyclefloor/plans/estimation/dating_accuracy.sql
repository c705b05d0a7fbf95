WITH rates AS (${floored_rates}),
announced AS (
    SELECT DISTINCT country, quarter, a.kind, period
    FROM announced_turns a JOIN rates USING (country, quarter)
    WHERE a.kind IN ('peak', 'trough')
)
SELECT
    a.country, a.quarter, a.kind,
    d.quarter AS detected_quarter,
    d.period - a.period AS offset_quarters,
    d.quarter IS NOT NULL AS found
FROM announced a
LEFT JOIN rates d ON d.country = a.country AND d.kind = a.kind AND abs(d.period - a.period) <= 8
QUALIFY row_number() OVER (
    PARTITION BY a.country, a.quarter, a.kind ORDER BY abs(d.period - a.period), d.period
) = 1
