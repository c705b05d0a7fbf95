-- The rows of readings(country, measure, month_start, level) that have all 13 months around them.
SELECT
    r.country, r.measure, r.month_start, r.level,
    sum(near.level / if(abs(distance) = 6, 24, 12) ORDER BY distance) AS trend
FROM (SELECT *, unnest(range(-6, 7))::INTEGER AS distance FROM readings) r
JOIN readings near
    ON near.country = r.country AND near.measure = r.measure
    AND near.month_start = r.month_start + to_months(distance)
GROUP BY ALL
HAVING count(*) = 13
