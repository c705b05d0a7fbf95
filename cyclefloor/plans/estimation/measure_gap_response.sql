WITH measure_gaps AS (
    SELECT
        country, measure, quarter,
        unnest(['plain', 'shifted']) AS fit,
        unnest([level - floor, level - floor_lb]) AS gap
    FROM (${fitted_measures})
)
SELECT
    country, y.measure, fit,
    count(*) AS n_pairs,
    if(n_pairs >= 8 AND var_pop(x.gap) >= 1e-12, regr_slope(y.gap, x.gap), NULL) AS slope,
    if(slope IS NOT NULL, regr_intercept(y.gap, x.gap), NULL) AS intercept,
    if(slope IS NOT NULL AND var_pop(y.gap) >= 1e-12, corr(y.gap, x.gap), NULL) AS correlation
FROM measure_gaps x JOIN measure_gaps y USING (country, quarter, fit)
WHERE x.measure = 'urate' AND y.measure <> 'urate' AND x.gap + y.gap IS NOT NULL
GROUP BY country, y.measure, fit
