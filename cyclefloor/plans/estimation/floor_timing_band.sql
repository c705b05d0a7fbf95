WITH rates AS (${floored_rates}),
flagged_rows AS (
    SELECT
        r.country, r.quarter, r.pos, r.level, r.is_trough,
        {'of': r.country, 'by': shift} AS series,
        coalesce(origin.is_peak, 0) AS is_peak
    FROM (SELECT *, unnest(range(-2, 3)) AS shift FROM rates) r
    LEFT JOIN rates origin ON origin.country = r.country AND origin.pos = r.pos - shift
)
SELECT
    country, quarter, level AS urate,
    count(floor)::INTEGER AS n_floors,
    min(floor) AS floor_low,
    max(floor) AS floor_high,
    level - max(floor) AS gap_low,
    level - min(floor) AS gap_high
FROM (${floor_through_peaks})
GROUP BY country, quarter, level
