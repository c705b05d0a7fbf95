WITH series_rows AS (SELECT *, country AS series, urate AS level FROM (${prepare_series}))
SELECT country, quarter, pos, if(is_peak = 1, 'peak', 'trough') AS kind, urate
FROM (${date_cycles})
WHERE is_peak + is_trough > 0
