-- Every history up to a quarter is estimated as a series of its own.
WITH rates AS (SELECT *, row_number() OVER (ORDER BY country, pos) AS id FROM (${floored_rates})),
series_rows AS (
    SELECT now.id AS series, past.pos, past.level, past.multiplier
    FROM rates now JOIN rates past ON past.country = now.country AND past.pos <= now.pos
)
SELECT
    country, quarter,
    history.n_anchors AS n_peaks_known,
    history.gap AS realtime_gap,
    rates.gap AS final_gap,
    rates.gap - history.gap AS gap_revision
FROM rates JOIN (${fit_floor}) history ON history.series = rates.id AND history.pos = rates.pos
