WITH listed AS (
    SELECT drop_id, unnest((SELECT list(market) FROM sheets)) AS market FROM feed_files
    UNION
    SELECT drop_id, market FROM primary_files
),
sizes AS (
    SELECT market, usable, count(row_no) AS catalog_row_count
    FROM sheets LEFT JOIN catalog_rows USING (market) GROUP BY ALL
)
SELECT drop_id, market,
    CASE
        WHEN file_id IS NULL THEN 'not_delivered'
        WHEN usable IS NULL THEN 'no_sheet'
        WHEN usable THEN 'matched'
        ELSE 'unusable_sheet'
    END AS state,
    period, catalog_row_count
FROM listed LEFT JOIN primary_files USING (drop_id, market) LEFT JOIN sizes USING (market)
