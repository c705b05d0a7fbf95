WITH sources AS (
    SELECT country, quarter, urate, 'download' AS source FROM (${compile_quarterly_panel})
    UNION ALL
    SELECT country, quarter, urate, 'feed' FROM (${stream_quarterly_panel})
)
SELECT
    country, source,
    count(p.urate) AS n_common,
    count(*) - n_common AS n_new,
    avg(s.urate - p.urate) AS mean_difference,
    max(abs(s.urate - p.urate)) AS max_abs_difference,
    if(
        n_common >= 8
            AND least(var_pop(p.urate), var_pop(s.urate) FILTER (p.urate IS NOT NULL)) >= 1e-12,
        corr(s.urate, p.urate),
        NULL
    ) AS correlation
FROM sources s LEFT JOIN urate_quarterly p USING (country, quarter)
GROUP BY country, source
