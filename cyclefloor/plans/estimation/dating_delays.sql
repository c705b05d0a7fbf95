-- Every history up to a quarter is dated as a series of its own.
WITH rates AS (SELECT *, row_number() OVER (ORDER BY country, pos) AS id FROM (${floored_rates})),
series_rows AS (
    SELECT now.id AS series, past.pos, past.level, past.multiplier
    FROM rates now JOIN rates past ON past.country = now.country AND past.pos <= now.pos
),
reports AS (
    SELECT
        turn.country, turn.quarter, turn.kind,
        now.quarter AS as_of,
        now.period - turn.period AS age,
        seen.pos IS NOT NULL AS reported,
        bool_and(reported) OVER (PARTITION BY turn.id ORDER BY now.pos DESC) AS settled
    FROM rates turn
    JOIN rates now ON now.country = turn.country AND now.pos >= turn.pos
    LEFT JOIN (FROM (${date_cycles}) WHERE is_peak + is_trough > 0) seen
        ON seen.series = now.id AND seen.pos = turn.pos AND seen.is_peak = turn.is_peak
    WHERE turn.kind IS NOT NULL
)
SELECT
    country, quarter, kind,
    min(as_of) FILTER (reported) AS first_reported,
    (min(age) FILTER (reported))::BIGINT AS quarters_to_report,
    (min(age) FILTER (settled))::BIGINT AS quarters_to_settle
FROM reports
GROUP BY ALL
