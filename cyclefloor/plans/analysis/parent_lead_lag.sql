WITH gaps AS (SELECT country, period, gap FROM (${floored_rates}) WHERE gap IS NOT NULL),
leads AS (
    SELECT
        c.country, parent_country, best_lead, corr(c.gap, p.gap) AS correlation, count(*) AS n_pairs
    FROM (
        SELECT *, unnest(range(-8, 9))::INTEGER AS best_lead
        FROM gaps JOIN country_directory USING (country)
    ) c
    JOIN gaps p ON p.country = parent_country AND p.period = c.period + best_lead
    GROUP BY ALL
    HAVING count(*) >= 20 AND least(var_pop(c.gap), var_pop(p.gap)) >= 1e-12
)
SELECT *
FROM (FROM leads QUALIFY correlation >= max(correlation) OVER (PARTITION BY country) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY abs(best_lead), best_lead) = 1
