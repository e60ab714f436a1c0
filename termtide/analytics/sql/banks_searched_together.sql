WITH bank_words AS (
    SELECT DISTINCT regexp_extract_all(lower(bank), '[\pL\pM\pN]+') AS words FROM volume_history
),
brands AS (
    SELECT DISTINCT
        array_to_string(if(words[-1] IN ('bank', 'trust', 'savings', 'capital'), words[:-2], words), ' ') AS brand
    FROM bank_words WHERE brand <> ''
),
named AS (
    SELECT keywords, brand
    FROM (SELECT DISTINCT keywords, regexp_extract_all(keywords, '[\pL\pM\pN]+') AS words FROM keyword_volumes)
    JOIN brands ON contains(' ' || array_to_string(words, ' ') || ' ', ' ' || brand || ' ')
),
pairs AS (
    SELECT country, year(period) AS year, a.brand, b.brand AS rival,
        count(DISTINCT keywords) AS keyword_count, sum(volume)::BIGINT AS volume
    FROM keyword_volumes JOIN named a USING (keywords) JOIN named b USING (keywords)
    WHERE a.brand <> b.brand GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY country, year, brand ORDER BY volume DESC) AS rival_rank FROM pairs
