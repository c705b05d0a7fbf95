WITH urate_quarterly AS (${compile_quarterly_panel})
SELECT * FROM (${publish_gap_table})
