SELECT *
FROM panel_revisions
WHERE country IS NOT NULL
    AND regexp_full_match(quarter, '[0-9]{4}Q[1-4]')
    AND (change_kind = 'delete' OR (change_kind = 'upsert' AND isfinite(urate)))
QUALIFY row_number() OVER (
    PARTITION BY country, quarter ORDER BY issued_at DESC, revision_id DESC
) = 1
