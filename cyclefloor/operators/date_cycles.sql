-- Dates the rows of series_rows(series, pos, level, multiplier), one rule per step of the scan.
WITH RECURSIVE
whole AS (
    SELECT series, list(level ORDER BY pos) AS y, max(multiplier) * stddev_samp(level) AS threshold
    FROM series_rows
    GROUP BY series
),
scan (series, direction, candidate, probe, confirmed, dated) AS (
    SELECT series, 1, 1, 2, false, NULL::INTEGER FROM whole
    UNION ALL
    SELECT
        series,
        if(action = 'date', -direction, direction),
        if(action = 'test', candidate, candidate + 1),
        if(action = 'date', candidate + 2, probe + 1),
        CASE action WHEN 'slide' THEN confirmed WHEN 'date' THEN false ELSE far_enough END,
        if(action = 'date', candidate, NULL)
    FROM (
        SELECT
            scan.*,
            direction * y[candidate + 1] + threshold <= direction * y[probe + 1] AS far_enough,
            CASE
                WHEN direction * y[candidate + 1] > direction * y[probe + 1] THEN 'slide'
                WHEN confirmed THEN 'date'
                ELSE 'test'
            END AS action
        FROM scan JOIN whole USING (series)
        WHERE probe < len(y)
    )
)
SELECT
    r.*,
    coalesce(s.direction = -1, false)::INTEGER AS is_peak,
    coalesce(s.direction = 1, false)::INTEGER AS is_trough
FROM series_rows r LEFT JOIN scan s ON s.series = r.series AND s.dated = r.pos
