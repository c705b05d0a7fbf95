WITH revised AS (SELECT country, quarter, urate FROM (${merge_panel_revisions}))
SELECT * FROM (WITH urate_quarterly AS (FROM revised) SELECT * FROM (${turning_points}))
