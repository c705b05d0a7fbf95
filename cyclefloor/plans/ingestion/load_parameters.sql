SELECT
    country,
    if(isfinite(x_multiplier_choice) AND x_multiplier_choice >= 0, x_multiplier_choice, NULL)
        AS multiplier,
    if(regexp_full_match(tlb, '[0-9]{4}Q[1-4]'), tlb, NULL) AS start_quarter,
    make_date(start_quarter[:4]::INTEGER, 3 * start_quarter[6]::INTEGER - 2, 1) AS start_date,
    CASE
        WHEN multiplier IS NULL THEN 'bad_multiplier'
        WHEN tlb <> '' AND start_quarter IS NULL THEN 'bad_bound'
        ELSE 'valid'
    END AS status,
    line_no,
    count(*) OVER (PARTITION BY country) AS n_lines
FROM country_parameters
WHERE country IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY country)
