WITH rates AS (${floored_rates}),
chords AS (
    SELECT
        country, cycle + 1 AS number, pos AS x, urate AS v,
        coalesce((lead(urate) OVER w - urate) / (lead(pos) OVER w - pos), 0) AS slope,
        arg_max(urate, pos) OVER (PARTITION BY country) AS last_anchor
    FROM rates
    WHERE is_peak = 1
    WINDOW w AS (PARTITION BY country ORDER BY pos)
)
SELECT
    r.country, quarter,
    if(is_peak = 1, urate, NULL) AS anchor,
    if(cycle + is_peak > 0 AND cycle < n_anchors, v + slope * (pos - x), NULL) AS curve_inside,
    if(cycle = n_anchors, last_anchor, curve_inside) AS curve_held,
    v + slope * (pos - x) AS curve_extended
FROM rates r
LEFT JOIN chords c ON c.country = r.country AND c.number = greatest(1, least(cycle, n_anchors - 1))
