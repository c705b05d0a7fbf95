WITH raw_rows AS (SELECT *, count(*) AS copies FROM raw_observations GROUP BY ALL)
SELECT
    coalesce(bloc, '(unknown)') AS bloc,
    date_trunc('week', make_timestamp(epoch_us(released_at)))::DATE AS week_start,
    sum(copies)::BIGINT AS n_received,
    count(*) AS n_distinct,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'missing') AS n_missing,
    count(*) FILTER (status NOT IN ('ok', 'missing')) AS n_bad
FROM (${type_readings}) LEFT JOIN country_directory USING (country)
GROUP BY 1, 2
