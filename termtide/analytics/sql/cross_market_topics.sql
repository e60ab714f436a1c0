WITH once AS (
    SELECT coalesce(lower(nullif(en_translations, '-')), keywords) AS topic, year, country, keywords, period,
        max(search_volume) AS largest
    FROM measurements WHERE country IS NOT NULL GROUP BY ALL
)
SELECT topic, year, count(DISTINCT country) AS countries, count(DISTINCT keywords) AS keyword_count,
    sum(largest)::BIGINT AS volume, first(country ORDER BY in_country DESC, country) AS top_country,
    max(in_country)::BIGINT AS top_volume
FROM (SELECT *, sum(largest) OVER (PARTITION BY topic, year, country) AS in_country FROM once)
GROUP BY topic, year
HAVING count(DISTINCT country) > 1
