WITH compared AS (
    SELECT coalesce(n.country, b.country) AS country, coalesce(n.period, b.period) AS period, n.volume AS later,
        b.volume AS earlier
    FROM keyword_volumes n
    FULL JOIN (SELECT * REPLACE ((period + INTERVAL 1 YEAR)::DATE AS period) FROM keyword_volumes) b
        ON n.country IS NOT DISTINCT FROM b.country AND n.keywords = b.keywords AND n.period = b.period
)
SELECT country, period, sum(later)::BIGINT AS volume, sum(earlier)::BIGINT AS volume_before,
    count(later - earlier) AS continuing_keywords,
    coalesce(sum(later - earlier), 0)::BIGINT AS continuing_change,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::BIGINT AS added_volume,
    coalesce(sum(earlier) FILTER (later IS NULL), 0)::BIGINT AS dropped_volume,
    sum(later - earlier) / nullif(greatest(sum(earlier) FILTER (later IS NOT NULL), 0), 0) AS growth
FROM compared
GROUP BY country, period
HAVING count(later) > 0 AND count(earlier) > 0
