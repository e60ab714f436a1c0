WITH series AS (
    SELECT {dims}, count(market) > 0 AS listed, count(period) AS months, min(period) AS first_period,
        max(period) AS last_period,
        last(search_volume ORDER BY period NULLS FIRST) AS last_volume
    FROM (SELECT {dims}, market FROM entries UNION ALL BY NAME SELECT {dims}, period, search_volume FROM observations)
    GROUP BY {dims}
)
SELECT {dims},
    CASE
        WHEN listed THEN if(months > 0, 'continuing', 'new')
        WHEN to_json([bank, segment, country, language, lower(keywords)])
            IN (SELECT to_json([bank, segment, country, language, keywords]) FROM entries) THEN 'relabeled'
        ELSE 'retired'
    END AS state,
    months, first_period, last_period, last_volume
FROM series
