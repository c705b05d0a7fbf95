WITH points AS (
    SELECT country, quarter, kind, status, 4 * quarter[:4]::INTEGER + quarter[6]::INTEGER AS period
    FROM (
        SELECT *, 'retracted' AS status FROM (${turning_points})
        UNION ALL
        SELECT *, 'added' FROM (${stream_turning_points})
    )
)
SELECT
    p.country, p.quarter, p.kind, p.status,
    first(o.quarter ORDER BY abs(o.period - p.period), o.period) AS nearest_quarter
FROM points p
LEFT JOIN points o ON o.country = p.country AND o.kind = p.kind AND o.status <> p.status
GROUP BY ALL
HAVING nearest_quarter IS DISTINCT FROM p.quarter
