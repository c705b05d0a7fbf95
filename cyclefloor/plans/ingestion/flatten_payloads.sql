WITH newest AS (
    FROM (${judged_responses})
    WHERE http_status = 200 AND observations IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
elements AS (
    SELECT
        series_id, fetch_id,
        unnest(observations) AS element,
        (generate_subscripts(observations, 1) - 1)::INTEGER AS ordinal
    FROM newest
)
SELECT
    country, ordinal, series_id, fetch_id,
    element ->> 'date' AS obs_date,
    element ->> 'value' AS urate
FROM series_manifest JOIN elements USING (series_id)
