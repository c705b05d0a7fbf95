WITH monthly AS (FROM (${resample_observations}) WHERE grain = 'month'),
recent AS (
    SELECT country, month_start, avg(urate) AS recent_mean
    FROM (SELECT *, (period_start + to_months(unnest([0, 1, 2])))::DATE AS month_start FROM monthly)
    GROUP BY ALL
    HAVING count(*) = 3
),
lows AS (
    SELECT country, later AS month_start, min(recent_mean) AS prior_low
    FROM (
        SELECT *, (month_start + to_months(unnest(range(1, 13))::INTEGER))::DATE AS later
        FROM recent
    )
    GROUP BY ALL
)
SELECT *, recent_mean - prior_low AS rise
FROM recent JOIN lows USING (country, month_start)
WHERE rise >= 0.5 - 1e-9
