WITH flagged_rows AS (
    SELECT
        country AS series, quarter, urate AS level, is_peak, is_trough,
        row_number() OVER (PARTITION BY country ORDER BY quarter) - 1 AS pos
    FROM urate_quarterly JOIN (${flag_announced_turns}) USING (country, quarter)
)
SELECT
    series AS country, quarter, level AS urate, n_anchors,
    floor AS urate_floor, level - floor AS urate_gap
FROM (${floor_through_peaks})
