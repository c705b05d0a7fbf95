-- Trial 8 is the country's own multiplier.
WITH series_rows AS (
    SELECT
        country, pos, in_downturn, trial, {'of': country, 'trial': trial} AS series, urate AS level,
        [0.25, 0.5, 0.75, 1, 1.25, 1.5, 2, multiplier][trial] AS multiplier
    FROM (SELECT *, unnest(range(1, 9)) AS trial FROM (${prepare_series}))
    JOIN (${flag_announced_turns}) USING (country, quarter)
),
scores AS (
    SELECT
        country, trial, multiplier,
        count(in_downturn) AS n_labelled,
        avg(((episode % 2 = 1) = in_downturn)::INTEGER) AS agreement
    FROM (${fit_floor})
    GROUP BY ALL
)
SELECT
    country, best.n_labelled,
    best.multiplier AS best_multiplier, best.agreement AS best_agreement,
    own.multiplier AS current_multiplier, own.agreement AS current_agreement
FROM scores best JOIN scores own USING (country)
WHERE best.trial < 8 AND own.trial = 8 AND own.n_labelled > 0
QUALIFY row_number() OVER (
    PARTITION BY country ORDER BY best.agreement DESC, abs(best.multiplier - 1), best.multiplier
) = 1
