WITH episodes AS (FROM (${episode_summary}) WHERE phase <> 'initial'),
risks AS (
    SELECT
        phase, duration,
        count(*) AS n_at_risk,
        count(*) FILTER (n_rows = duration AND complete) AS n_ended,
        count(*) FILTER (n_rows = duration AND NOT complete) AS n_censored
    FROM (SELECT DISTINCT phase, n_rows AS duration FROM episodes) JOIN episodes USING (phase)
    WHERE n_rows >= duration
    GROUP BY ALL
)
SELECT
    *,
    n_ended / n_at_risk AS hazard,
    product(1 - hazard) OVER (PARTITION BY phase ORDER BY duration) AS survival
FROM risks
