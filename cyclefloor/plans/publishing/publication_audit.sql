WITH mentions AS (
    SELECT country, 'stored' AS stage FROM urate_quarterly
    UNION ALL SELECT country, if(status = 'valid', 'valid', 'invalid') FROM (${load_parameters})
    UNION ALL SELECT country, 'excluded' FROM excluded_countries
    UNION ALL SELECT country, 'kept' FROM (${prepare_series})
    UNION ALL SELECT country, kind FROM (${turning_points})
    UNION ALL SELECT country, 'combined' FROM (${publish_gap_table})
    UNION ALL SELECT country, 'file' FROM (${publish_country_files})
)
SELECT
    country,
    CASE
        WHEN NOT bool_or(stage = 'stored') THEN 'no_data'
        WHEN bool_or(stage = 'invalid') THEN 'bad_parameters'
        WHEN NOT bool_or(stage = 'valid') THEN 'no_parameters'
        WHEN NOT bool_or(stage = 'kept') THEN 'trimmed_away'
        WHEN bool_or(stage = 'excluded') THEN 'excluded'
        WHEN NOT bool_or(stage = 'peak') THEN 'no_floor'
        ELSE 'published'
    END AS outcome,
    count(*) FILTER (stage = 'stored') AS n_stored,
    count(*) FILTER (stage = 'kept') AS n_kept,
    count(*) FILTER (stage = 'combined') AS n_combined,
    count(*) FILTER (stage = 'file') AS n_country_file
FROM mentions
WHERE country IS NOT NULL
GROUP BY country
