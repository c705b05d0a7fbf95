-- A full rebuild from the revised panel.
WITH revised AS (SELECT country, quarter, urate FROM (${merge_panel_revisions}))
SELECT *, country IN (SELECT country FROM (${winning_revisions})) AS recomputed
FROM (WITH urate_quarterly AS (FROM revised) SELECT * FROM (${publish_gap_table}))
