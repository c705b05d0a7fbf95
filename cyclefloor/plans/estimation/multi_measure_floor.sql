SELECT
    country, measure, quarter, level, is_peak, is_trough, episode, cycle, pace,
    if(measure IN ('ln_lforce', 'ln_nks'), floor, curve) AS level_floor,
    if(measure IN ('ln_lforce', 'ln_nks'), floor_lb, curve_lb) AS level_floor_lb,
    borrowed
FROM (${fitted_measures})
