SELECT country, quarter, urate, n_anchors, curve FROM (${floored_rates})
