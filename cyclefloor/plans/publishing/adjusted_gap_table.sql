WITH urate_quarterly AS (
    SELECT
        country,
        printf('%04dQ%d', year(month_start), quarter(month_start)) AS quarter,
        round(avg(urate_sa), 9) AS urate
    FROM (${seasonal_adjust_additive})
    WHERE urate_sa IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM (${publish_gap_table})
