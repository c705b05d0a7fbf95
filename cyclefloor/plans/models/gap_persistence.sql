WITH gaps AS (SELECT country, period, gap FROM (${floored_rates}) WHERE gap IS NOT NULL)
SELECT
    b.country,
    count(a.gap) AS n_pairs,
    if(n_pairs >= 8 AND var_pop(a.gap) >= 1e-12, regr_slope(b.gap, a.gap), NULL) AS persistence,
    if(persistence IS NOT NULL, regr_intercept(b.gap, a.gap), NULL) AS intercept,
    CASE WHEN persistence > 0.000001 AND persistence < 0.999999 THEN ln(0.5) / ln(persistence) END
        AS half_life
FROM gaps b LEFT JOIN gaps a ON a.country = b.country AND a.period = b.period - 1
GROUP BY b.country
