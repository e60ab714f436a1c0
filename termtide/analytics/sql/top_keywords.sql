WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, period ORDER BY volume DESC, keywords) AS place
    FROM keyword_volumes
)
SELECT r.country, r.period, r.place::INT AS place, r.keywords, r.volume, e.place AS previous_place
FROM ranked r
LEFT JOIN ranked e
    ON e.country IS NOT DISTINCT FROM r.country AND e.keywords = r.keywords AND e.period = r.period - INTERVAL 1 MONTH
WHERE r.place <= 10
