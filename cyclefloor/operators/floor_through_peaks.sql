-- Segments and floors the rows of flagged_rows(series, pos, level, is_peak, is_trough).
WITH RECURSIVE
anchors AS (
    SELECT
        series, pos AS x, level AS v,
        row_number() OVER w AS i,
        count(*) OVER (PARTITION BY series) AS m,
        pos - lag(pos) OVER w AS h_in,
        lead(pos) OVER w - pos AS h_out,
        (level - lag(level) OVER w) / h_in AS s_in,
        (lead(level) OVER w - level) / h_out AS s_out
    FROM flagged_rows
    WHERE is_peak = 1
    WINDOW w AS (PARTITION BY series ORDER BY pos)
),
-- The second derivative at anchor i is p + q times the one at anchor i + 1.
forward (series, i, p, q) AS (
    SELECT series, i, 0::DOUBLE, 1::DOUBLE FROM anchors WHERE i = 1 AND m > 2
    UNION ALL
    SELECT
        a.series, a.i,
        (8 * (s_out - s_in) - h_in * p) / (3 * (h_in + h_out) + h_in * q),
        -h_out / (3 * (h_in + h_out) + h_in * q)
    FROM forward f JOIN anchors a ON a.series = f.series AND a.i = f.i + 1 AND a.i < a.m
),
bends (series, i, bend) AS (
    SELECT series, max(i) + 1, arg_max(p / (1 - q), i) FROM forward WHERE i > 1 GROUP BY series
    UNION ALL
    SELECT f.series, f.i, p + q * bend
    FROM bends b JOIN forward f ON f.series = b.series AND f.i = b.i - 1
),
intervals AS (
    SELECT
        *,
        coalesce(bend, 0) AS a0,
        coalesce(lead(bend) OVER (PARTITION BY series ORDER BY i), 0) AS a1
    FROM anchors LEFT JOIN bends USING (series, i)
),
segmented AS (
    SELECT
        *,
        (sum(is_peak + is_trough) OVER w - greatest(is_peak, is_trough))::BIGINT AS episode,
        (sum(is_peak) OVER w - is_peak)::BIGINT AS cycle,
        (sum(is_peak) OVER (PARTITION BY series))::BIGINT AS n_anchors
    FROM flagged_rows
    WINDOW w AS (PARTITION BY series ORDER BY pos)
),
curves AS (
    SELECT
        r.*,
        v + coalesce(s_out, 0) * (pos - x) + if(
            pos > x AND pos < x + h_out,
            a0 * (pos - x) ** 2 / 2 - (pos - x) * h_out * (3 * a0 + a1) / 8
                + (a1 - a0) * greatest(pos - x - h_out / 2, 0) ** 2 / 2,
            0
        ) AS curve
    FROM segmented r
    LEFT JOIN intervals n
        ON n.series = r.series AND n.i = greatest(1, least(r.cycle, r.n_anchors - 1))
)
SELECT
    *,
    CASE
        WHEN curve IS NULL THEN NULL
        WHEN abs(curve - level) <= 1e-9 THEN greatest(level, 0)
        WHEN abs(curve) <= 1e-9 THEN 0
        ELSE greatest(least(curve, level), 0)
    END AS floor
FROM curves
