WITH leveled AS (
    SELECT level, if(level >= 1, year, NULL) AS year, if(level >= 2, country, NULL) AS country,
        if(level >= 3, segment, NULL) AS segment, if(level >= 4, keywords_grouping, NULL) AS keywords_grouping,
        m.country AS searched_in, keywords, period, search_volume
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS level FROM measurements) m
)
SELECT level, year, country, segment, keywords_grouping,
    sum(n)::BIGINT AS observations, sum(total)::BIGINT AS tracked_volume,
    count(DISTINCT keywords) AS keyword_count, sum(largest)::BIGINT AS unique_volume
FROM (
    SELECT * EXCLUDE (search_volume), count(*) AS n, sum(search_volume) AS total, max(search_volume) AS largest
    FROM leveled GROUP BY ALL
)
GROUP BY ALL
