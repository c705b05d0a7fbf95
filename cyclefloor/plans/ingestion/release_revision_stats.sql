WITH observations AS (
    SELECT
        country,
        last(nanos ORDER BY released_at)
            - first(nanos ORDER BY released_at) FILTER (nanos IS NOT NULL) AS revision
    FROM (${one_release_per_instant})
    GROUP BY country, series_id, obs_day
    HAVING count(nanos) > 0
)
SELECT
    country,
    count(*) AS n_obs,
    count(*) FILTER (revision IS NULL) AS n_withdrawn,
    count(*) FILTER (revision <> 0) AS n_revised,
    avg(revision) / 1e9 AS mean_revision,
    avg(abs(revision)) / 1e9 AS mean_abs_revision,
    max(abs(revision)) / 1e9 AS max_abs_revision
FROM observations
GROUP BY country
