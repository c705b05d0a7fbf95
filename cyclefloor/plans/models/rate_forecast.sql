-- Fitted in two simple regressions: first the gap is taken out of both the change and the target.
WITH rates AS (
    SELECT *, pos = max(pos) OVER (PARTITION BY country) AS is_last FROM (${floored_rates})
),
usable AS (
    SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM rates WHERE gap + urate_diff IS NOT NULL
),
training AS (
    SELECT horizon, u.gap, u.urate_diff, later.urate - u.urate AS target
    FROM usable u
    JOIN rates later ON later.country = u.country AND later.period = u.period + horizon
),
on_gap AS (
    SELECT
        horizon,
        regr_intercept(target, gap) AS t0, regr_slope(target, gap) AS t1,
        regr_intercept(urate_diff, gap) AS d0, regr_slope(urate_diff, gap) AS d1
    FROM training
    GROUP BY horizon
    HAVING least(var_pop(gap), var_pop(urate_diff), 1 - corr(gap, urate_diff) ** 2) >= 1e-12
),
models AS (
    SELECT on_gap.*, regr_slope(target - t1 * gap, urate_diff - d1 * gap) AS on_change
    FROM training JOIN on_gap USING (horizon)
    GROUP BY ALL
)
SELECT
    country, horizon,
    quarter AS origin_quarter,
    printf('%04dQ%d', (period + horizon) // 4, (period + horizon) % 4 + 1) AS target_quarter,
    (SELECT count(*) FROM training t WHERE t.horizon = usable.horizon) AS n_train,
    urate + t0 + t1 * gap + on_change * (urate_diff - d0 - d1 * gap) AS forecast
FROM usable LEFT JOIN models USING (horizon)
WHERE is_last
