WITH RECURSIVE
rates AS (SELECT country, quarter, gap FROM (${floored_rates}) WHERE gap IS NOT NULL),
lineage (country, weight, ancestor, visited) AS (
    SELECT country, labour_force, parent_country, [country]
    FROM country_directory
    WHERE labour_force > 0 AND parent_country <> country
    UNION ALL
    SELECT l.country, weight, d.parent_country, list_append(visited, ancestor)
    FROM lineage l JOIN country_directory d ON d.country = l.ancestor
    WHERE d.parent_country <> ancestor AND NOT list_contains(visited, d.parent_country)
)
SELECT
    ancestor, r.quarter,
    count(*) AS n_descendants,
    max(len(visited))::INTEGER AS max_depth,
    sum(weight * r.gap) / sum(weight) AS descendant_gap,
    max(own.gap) AS own_gap
FROM lineage l
JOIN rates r ON r.country = l.country
LEFT JOIN rates own ON own.country = ancestor AND own.quarter = r.quarter
GROUP BY ALL
