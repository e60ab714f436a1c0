WITH pairs AS (
    SELECT v.*, e.volume AS other, date_diff('month', e.period, v.period) AS age
    FROM keyword_volumes v
    JOIN keyword_volumes e ON e.country IS NOT DISTINCT FROM v.country AND e.keywords = v.keywords
)
SELECT country, keywords, period, volume,
    max((volume - other) / other) FILTER (age = 1 AND other > 0) AS month_growth,
    max((volume - other) / other) FILTER (age = 12 AND other > 0) AS year_growth,
    avg(other) FILTER (age < 3) AS mean_3,
    avg(other) FILTER (age < 12) AS mean_12,
    (sum(other) FILTER (age < month(period)))::BIGINT AS year_to_date
FROM pairs
WHERE age >= 0
GROUP BY country, keywords, period, volume
