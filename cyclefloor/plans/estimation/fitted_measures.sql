-- Every measure with its plain and its shifted curve, each also clamped.
WITH levels AS (
    SELECT *, level - lag(level) OVER (PARTITION BY country, measure ORDER BY quarter) AS level_diff
    FROM quarterly_measures UNPIVOT (level FOR measure IN (urate, youth_urate, ln_lforce, ln_nks))
    WHERE isfinite(level)
),
series_rows AS (
    SELECT
        levels.*, multiplier, [country, measure] AS series,
        row_number() OVER (PARTITION BY country, measure ORDER BY quarter) - 1 AS pos
    FROM levels JOIN (${load_parameters}) USING (country)
    WHERE status = 'valid' AND quarter >= coalesce(start_quarter, '')
),
offers AS (
    SELECT
        *,
        sum(is_peak + is_trough) OVER (PARTITION BY series) = 0
            AND bool_or(measure = 'urate' AND is_peak = 1) OVER (PARTITION BY country, quarter)
            AS takes_peak
    FROM (${date_cycles})
),
anchored AS (
    SELECT
        * REPLACE (if(takes_peak, 1, is_peak) AS is_peak),
        bool_or(takes_peak) OVER (PARTITION BY series) AS borrowed
    FROM offers
),
flagged_rows AS (
    SELECT *, false AS moved FROM anchored
    UNION ALL
    SELECT
        * REPLACE (
            list_append(series, 'moved') AS series,
            lead(is_peak, 1, 0) OVER (PARTITION BY country, measure ORDER BY pos) AS is_peak
        ),
        true
    FROM anchored
),
floors AS (
    SELECT
        * REPLACE (if(borrowed, 0, episode) AS episode)
    FROM (${floor_through_peaks})
)
SELECT
    country, measure, quarter, p.level, p.is_peak, p.is_trough, p.episode, p.cycle,
    avg(p.level_diff) OVER (PARTITION BY country, measure, p.episode) AS pace,
    p.curve, p.floor, m.curve AS curve_lb, m.floor AS floor_lb, p.borrowed
FROM floors p JOIN floors m USING (country, measure, quarter)
WHERE m.moved AND NOT p.moved
