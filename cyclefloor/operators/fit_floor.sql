-- Dates and floors the rows of series_rows(series, pos, level, multiplier).
WITH flagged_rows AS (${date_cycles})
SELECT
    *,
    level - floor AS gap,
    CASE
        WHEN floor <> 0 THEN level / floor
        WHEN floor = 0 AND level <> 0 THEN sign(level) * 'infinity'::DOUBLE
    END AS ratio
FROM (${floor_through_peaks})
