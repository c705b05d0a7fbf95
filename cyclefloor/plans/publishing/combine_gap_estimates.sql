WITH downloaded AS (${refresh_all_outputs}),
kept AS (${publish_gap_table}),
shifted AS (${shifted_floor})
SELECT
    country, quarter,
    coalesce(d.urate, p.urate) AS urate,
    coalesce(d.urate_ceiling, p.urate_ceiling) AS urate_ceiling,
    coalesce(d.urate_gap, p.urate_gap) AS urate_gap,
    urate_floor_lb,
    CASE WHEN p.urate IS NULL THEN 'download' WHEN d.urate IS NULL THEN 'panel' ELSE 'both' END
        AS source
FROM downloaded d
FULL JOIN (SELECT kept.*, urate_floor_lb FROM kept JOIN shifted USING (country, quarter)) p
    USING (country, quarter)
