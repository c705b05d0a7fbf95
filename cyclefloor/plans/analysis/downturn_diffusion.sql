SELECT
    bloc, quarter,
    count(*) AS n_countries,
    count(*) FILTER (episode % 2 = 1) AS n_downturn,
    count(*) FILTER (kind = 'peak') AS n_peaks,
    count(*) FILTER (kind = 'trough') AS n_troughs,
    n_downturn / n_countries AS downturn_share
FROM (
    SELECT quarter, episode, kind, unnest([coalesce(bloc, '(unknown)'), '(all)']) AS bloc
    FROM (${floored_rates}) LEFT JOIN country_directory USING (country)
)
GROUP BY bloc, quarter
