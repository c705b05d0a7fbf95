SELECT
    country, quarter,
    gap AS urate_gap,
    ratio AS urate_gap_ratio,
    urate,
    floor AS urate_ceiling,
    is_peak::DOUBLE AS urate_peak,
    is_trough::DOUBLE AS urate_trough
FROM (${floored_rates}) ANTI JOIN excluded_countries USING (country)
