WITH phases AS (
    SELECT country, parent_country, quarter, gap, episode % 2 AS downturn
    FROM (${floored_rates}) JOIN country_directory USING (country)
    WHERE episode > 0
)
SELECT
    a.country AS country_a, b.country AS country_b, parent_country,
    count(*) AS n_common,
    count(*) FILTER (a.downturn = b.downturn) AS n_same,
    n_same / n_common AS concordance,
    if(least(var_pop(a.gap), var_pop(b.gap)) >= 1e-12, corr(a.gap, b.gap), NULL) AS gap_correlation
FROM phases a JOIN phases b USING (parent_country, quarter)
WHERE a.country < b.country
GROUP BY a.country, b.country, parent_country
HAVING n_common >= 20
