-- The distinct responses, with the observations of those whose body is usable.
SELECT
    *,
    CASE WHEN json_valid(body) THEN
        if(json_type(body, '/observations') = 'ARRAY', (body -> '/observations')::JSON[], NULL)
    END AS observations
FROM (SELECT DISTINCT * FROM series_payloads WHERE series_id <> '')
