-- Each model is fitted from its own cases, in two simple regressions, and errors are taken one by one.
WITH numbered AS (
    SELECT *, 4 * left(quarter, 4)::INT + right(quarter, 1)::INT AS period FROM (${prepare_series})
),
cases AS MATERIALIZED (
    SELECT
        a.quarter, a.period, (b.period - a.period)::INT AS horizon,
        realtime_gap AS gap, a.urate_diff AS diff, b.urate - a.urate AS target
    FROM numbered a
    JOIN (${realtime_gaps}) USING (country, quarter)
    JOIN numbered b ON b.country = a.country AND b.period - a.period BETWEEN 1 AND 4
    WHERE realtime_gap + a.urate_diff IS NOT NULL
),
training AS (
    SELECT o.period, o.horizon, c.gap, c.diff, c.target
    FROM (SELECT DISTINCT period, horizon FROM cases) o
    JOIN cases c ON c.horizon = o.horizon AND c.period + c.horizon <= o.period
),
on_gap AS (
    SELECT
        period, horizon, count(*) AS n_train,
        regr_intercept(target, gap) AS t0, regr_slope(target, gap) AS t1,
        regr_intercept(diff, gap) AS d0, regr_slope(diff, gap) AS d1,
        least(var_pop(gap), var_pop(diff), 1 - corr(gap, diff) ** 2) >= 1e-12 AS is_unique
    FROM training
    GROUP BY period, horizon
    HAVING n_train >= 30
),
models AS (
    SELECT on_gap.*, regr_slope(target - t1 * gap, diff - d1 * gap) AS on_change
    FROM training JOIN on_gap USING (period, horizon)
    GROUP BY ALL
),
errors AS (
    SELECT *, if(is_unique, t0 + t1 * gap + on_change * (diff - d0 - d1 * gap) - target, NULL) AS miss
    FROM cases JOIN models USING (period, horizon)
)
SELECT
    quarter AS origin_quarter, horizon, n_train, count(*) AS n_test,
    avg(miss) AS bias, sqrt(avg(miss ** 2)) AS rmse, sqrt(avg(target ** 2)) AS naive_rmse
FROM errors
GROUP BY ALL
