WITH banks AS (
    SELECT country, segment, period, bank, count(*) AS keyword_count, sum(largest)::BIGINT AS volume
    FROM (SELECT country, segment, period, bank, keywords, max(search_volume) AS largest FROM measurements GROUP BY ALL)
    GROUP BY ALL
)
SELECT *,
    volume / nullif(sum(volume) OVER (PARTITION BY country, segment, period), 0) AS share,
    rank() OVER (PARTITION BY country, segment, period ORDER BY volume DESC) AS bank_rank
FROM banks
