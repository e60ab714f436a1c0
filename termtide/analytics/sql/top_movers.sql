WITH moves AS (
    SELECT v.*, e.volume AS previous_volume, v.volume - e.volume AS change, if(change > 0, 'up', 'down') AS direction
    FROM keyword_volumes v
    JOIN keyword_volumes e ON e.country IS NOT DISTINCT FROM v.country AND e.keywords = v.keywords
    WHERE e.period = v.period - INTERVAL 1 MONTH AND change <> 0
)
SELECT country, period, direction,
    row_number() OVER (PARTITION BY country, period, direction ORDER BY abs(change) DESC, keywords)::INT AS place,
    keywords, volume, previous_volume, change
FROM moves
QUALIFY place <= 10
