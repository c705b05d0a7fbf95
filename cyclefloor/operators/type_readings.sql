-- Types the rows of raw_rows(obs_date, urate); nanos is the rate in exact billionths.
SELECT
    * EXCLUDE (obs_date, urate),
    if(
        regexp_full_match(trim(obs_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND trim(obs_date, ' ') >= '0001',
        try_cast(obs_date AS DATE),
        NULL
    ) AS obs_day,
    if(
        regexp_full_match(trim(urate, ' '), '[+-]?[0-9]{1,9}(\.[0-9]{1,9})?'),
        trim(urate, ' '),
        NULL
    ) AS number,
    (number::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nanos,
    CASE
        WHEN obs_day IS NULL THEN 'bad_date'
        WHEN urate IS NULL OR trim(urate, ' ') = '.' THEN 'missing'
        WHEN number IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
FROM raw_rows
