WITH cycles AS (${cycle_summary}),
pairs AS (
    SELECT country, 'fall_on_rise' AS relation, rise AS x, fall AS y FROM cycles
    UNION ALL
    SELECT a.country, 'rise_on_fall', a.fall, b.rise
    FROM cycles a JOIN cycles b ON b.country = a.country AND b.cycle = a.cycle + 1
)
SELECT
    bloc, relation,
    count(*) AS n_pairs,
    if(n_pairs >= 3 AND var_pop(x) >= 1e-12, regr_slope(y, x), NULL) AS slope,
    if(slope IS NOT NULL, regr_intercept(y, x), NULL) AS intercept,
    if(slope IS NOT NULL AND var_pop(y) >= 1e-12, corr(y, x), NULL) AS correlation
FROM (
    SELECT pairs.*, unnest([coalesce(bloc, '(unknown)'), '(all)']) AS bloc
    FROM pairs LEFT JOIN country_directory USING (country)
)
GROUP BY bloc, relation
