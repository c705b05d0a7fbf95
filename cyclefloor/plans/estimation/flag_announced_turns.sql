WITH flagged AS (
    SELECT
        country, quarter,
        (count(*) FILTER (kind = 'peak') > 0)::INTEGER AS is_peak,
        (count(*) FILTER (kind = 'trough') > 0)::INTEGER AS is_trough
    FROM urate_quarterly LEFT JOIN announced_turns USING (country, quarter)
    GROUP BY ALL
)
SELECT
    r.*,
    (sum(r.is_peak + r.is_trough) OVER w - greatest(r.is_peak, r.is_trough))::BIGINT AS episode,
    (sum(r.is_peak) OVER w - r.is_peak)::BIGINT AS cycle,
    t.is_trough = 0 AS in_downturn
FROM flagged r
ASOF LEFT JOIN (FROM flagged WHERE is_peak + is_trough > 0) t
    ON t.country = r.country AND r.quarter > t.quarter
WINDOW w AS (PARTITION BY r.country ORDER BY r.quarter)
