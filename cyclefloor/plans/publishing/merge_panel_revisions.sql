WITH winners AS (${winning_revisions})
SELECT country, quarter, urate, 'kept' AS origin, NULL::BIGINT AS revision_id
FROM urate_quarterly ANTI JOIN winners USING (country, quarter)
UNION ALL
SELECT country, quarter, w.urate, if(p.urate IS NULL, 'inserted', 'updated'), revision_id
FROM winners w LEFT JOIN urate_quarterly p USING (country, quarter)
WHERE change_kind = 'upsert'
