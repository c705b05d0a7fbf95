WITH states AS (
    SELECT country, labour_force AS weight, unnest([coalesce(bloc, '(unknown)'), '(all)']) AS bloc
    FROM country_directory
    WHERE parent_country IS NULL AND labour_force > 0
)
SELECT
    bloc, quarter,
    count(*) AS n_countries,
    sum(weight)::BIGINT AS labour_force,
    sum(weight * g.urate) / sum(weight) AS urate,
    sum(weight * g.urate_ceiling) / sum(weight) AS urate_ceiling,
    sum(weight * g.urate_gap) / sum(weight) AS urate_gap,
    sum(weight * g.urate_gap / 100) AS excess_unemployed
FROM (${publish_gap_table}) g JOIN states USING (country)
WHERE g.urate_gap IS NOT NULL
GROUP BY bloc, quarter
