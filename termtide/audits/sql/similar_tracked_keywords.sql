WITH grams AS (
    SELECT *, list_distinct([substr(keywords, i, 3) FOR i IN range(1, length(keywords) - 1)]) AS trigrams
    FROM (
        SELECT market, keywords, true AS tracked FROM catalog_keywords
        UNION ALL
        SELECT market, keywords, false FROM feed_keywords ANTI JOIN catalog_keywords USING (market, keywords)
    )
),
uses AS (
    SELECT market, keywords, tracked, len(trigrams) AS size, unnest(trigrams) AS trigram FROM grams
)
SELECT market, f.keywords AS feed_keyword, c.keywords AS catalog_keyword,
    count(*) / (f.size + c.size - count(*)) AS similarity
FROM uses f JOIN uses c USING (market, trigram)
WHERE c.tracked AND NOT f.tracked
GROUP BY market, f.keywords, c.keywords, f.size, c.size
HAVING similarity >= 0.8
