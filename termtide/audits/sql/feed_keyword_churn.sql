WITH steps AS (
    SELECT market, drop_id, lag(drop_id) OVER (PARTITION BY market ORDER BY drop_id) AS previous_drop_id
    FROM deliveries QUALIFY previous_drop_id IS NOT NULL
),
later AS (
    SELECT s.*, keywords, search_volume FROM steps s JOIN last_rows r ON r.market = s.market AND r.drop_id = s.drop_id
),
earlier AS (
    SELECT s.*, keywords, search_volume
    FROM steps s JOIN last_rows r ON r.market = s.market AND r.drop_id = s.previous_drop_id
)
SELECT market, drop_id, keywords, previous_drop_id, change, search_volume
FROM (
    SELECT *, 'gained' AS change FROM later ANTI JOIN earlier USING (market, drop_id, keywords)
    UNION ALL
    SELECT *, 'lost' FROM earlier ANTI JOIN later USING (market, drop_id, keywords)
)
WHERE keywords IS NOT NULL
