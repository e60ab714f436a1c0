WITH monthly AS (
    SELECT bank, segment, country, language, lower(keywords) AS keywords, period,
        last(keywords_grouping ORDER BY row_no) AS keywords_grouping
    FROM history_rows WHERE period IS NOT NULL GROUP BY bank, segment, country, language, lower(keywords), period
),
flagged AS (
    SELECT *, lag(period) OVER timeline IS NULL
        OR keywords_grouping IS DISTINCT FROM lag(keywords_grouping) OVER timeline AS starts
    FROM monthly WINDOW timeline AS (PARTITION BY bank, segment, country, language, keywords ORDER BY period)
),
versions AS (
    SELECT bank, segment, country, language, keywords, version, keywords_grouping,
        min(period) AS valid_from, count(*) AS months
    FROM (
        SELECT *, sum(starts::INT)
            OVER (PARTITION BY bank, segment, country, language, keywords ORDER BY period)::INT AS version
        FROM flagged
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (months),
    lead(valid_from) OVER (PARTITION BY bank, segment, country, language, keywords ORDER BY version) AS valid_to, months
FROM versions
