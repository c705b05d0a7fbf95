WITH changes AS (
    FROM (${one_release_per_instant})
    WINDOW w AS (PARTITION BY country, series_id, obs_day ORDER BY released_at)
    QUALIFY row_number() OVER w = 1 OR nanos IS DISTINCT FROM lag(nanos) OVER w
)
SELECT
    country, series_id, obs_day,
    (row_number() OVER w)::INTEGER AS version,
    urate,
    released_at AS valid_from,
    lead(released_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY country, series_id, obs_day ORDER BY released_at)
