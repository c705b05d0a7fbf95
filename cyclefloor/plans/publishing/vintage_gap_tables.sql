-- Each vintage of a country is estimated as a country of its own, named with the year in front.
WITH vintages AS (SELECT [2005, 2010, 2015, 2020, 2025] AS years),
known AS (
    SELECT * EXCLUDE (vintage) REPLACE (vintage || country AS country)
    FROM (SELECT *, unnest((FROM vintages)) AS vintage FROM raw_observations)
    WHERE epoch_us(released_at) < epoch_us(make_date(vintage, 1, 1))
),
parameters AS (
    SELECT * REPLACE (unnest((FROM vintages)) || country AS country) FROM country_parameters
),
exclusions AS (SELECT unnest((FROM vintages)) || country AS country FROM excluded_countries)
SELECT country[:4]::INTEGER AS vintage, * REPLACE (country[5:] AS country)
FROM (
    WITH raw_observations AS (FROM known),
    country_parameters AS (FROM parameters),
    excluded_countries AS (FROM exclusions)
    SELECT * FROM (${feed_gap_table})
)
