SELECT
    quarter,
    (row_number() OVER (PARTITION BY quarter ORDER BY round(urate_gap, 6) DESC, country))::INTEGER
        AS rank,
    country, urate, urate_gap
FROM (${publish_gap_table})
WHERE urate_gap IS NOT NULL
QUALIFY rank <= 10
