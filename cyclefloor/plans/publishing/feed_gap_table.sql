WITH urate_quarterly AS (SELECT country, quarter, urate FROM (${stream_quarterly_panel}))
SELECT * FROM (${publish_gap_table})
