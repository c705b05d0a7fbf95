WITH RECURSIVE
rates AS (SELECT country, quarter, episode FROM (${floored_rates})),
relatives AS (
    SELECT a.country, b.country AS other
    FROM country_directory a JOIN country_directory b USING (parent_country)
    UNION SELECT country, parent_country FROM country_directory
    UNION SELECT parent_country, country FROM country_directory
),
links AS (
    SELECT r.country, other
    FROM relatives r
    JOIN rates a ON a.country = r.country AND a.episode > 0
    JOIN rates b ON b.country = other AND b.episode > 0 AND b.quarter = a.quarter
    WHERE r.country <> other
    GROUP BY ALL
    HAVING count(*) >= 20 AND 5 * count(*) FILTER (a.episode % 2 = b.episode % 2) >= 4 * count(*)
),
reached (country, member) AS (
    SELECT DISTINCT country, country FROM rates
    UNION
    SELECT r.country, other FROM reached r JOIN links l ON l.country = member
)
SELECT
    country,
    min(member) AS group_name,
    count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.country = reached.country) AS n_links
FROM reached
GROUP BY country
