-- The download report when the service answers with each series' latest recorded response.
WITH answers AS (
    FROM (${judged_responses})
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    country,
    series_id,
    CASE
        WHEN coalesce(series_id, '') = '' THEN 'no_series'
        WHEN fetch_id IS NULL THEN 'not_found'
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN observations IS NULL THEN 'bad_body'
        ELSE 'ok'
    END AS outcome,
    if(outcome = 'ok', len(observations), NULL) AS n_observations,
    if(outcome = 'ok', strlen(body), NULL) AS body_bytes
FROM series_manifest LEFT JOIN answers USING (series_id)
