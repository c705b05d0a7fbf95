WITH rates AS (${floored_rates}),
peaks AS (FROM rates WHERE kind = 'peak'),
gaps AS (SELECT country, cycle, max(gap) AS max_gap, sum(gap) AS total_gap FROM rates GROUP BY ALL)
SELECT
    country, cycle,
    opening.quarter AS start_quarter,
    trough.quarter AS trough_quarter,
    closing.quarter AS end_quarter,
    trough.pos - opening.pos AS downturn_rows,
    closing.pos - trough.pos AS recovery_rows,
    trough.urate - opening.urate AS rise,
    trough.urate - closing.urate AS fall,
    max_gap, total_gap
FROM peaks closing
JOIN (SELECT * REPLACE (cycle + 1 AS cycle) FROM peaks) opening USING (country, cycle)
JOIN (FROM rates WHERE kind = 'trough') trough USING (country, cycle)
JOIN gaps USING (country, cycle)
