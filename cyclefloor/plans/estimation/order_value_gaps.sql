WITH means AS (
    SELECT
        n_name AS series,
        printf('%04dQ%d', year(o_orderdate), quarter(o_orderdate)) AS quarter,
        sum(o_totalprice::VARCHAR::DECIMAL(30, 2) * 100)::DOUBLE / (100 * count(*)) AS level
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
),
series_rows AS (
    SELECT *, 1 AS multiplier, row_number() OVER (PARTITION BY series ORDER BY quarter) - 1 AS pos
    FROM means
)
SELECT
    series AS nation, quarter, level AS order_value, is_peak, is_trough,
    floor AS value_floor, gap AS value_gap, ratio AS gap_ratio
FROM (${fit_floor})
