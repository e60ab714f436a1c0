WITH reports AS (
    SELECT *, lag(search_volume) OVER (PARTITION BY market, keywords, period ORDER BY drop_id, position) AS earlier
    FROM month_cells SEMI JOIN last_rows_per_feed USING (file_id, row_no)
    WHERE keywords IS NOT NULL AND search_volume IS NOT NULL
)
SELECT market, keywords, period, count(*) AS reports, count(*) FILTER (search_volume <> earlier) AS changes,
    first(search_volume ORDER BY drop_id, position) AS first_volume,
    last(search_volume ORDER BY drop_id, position) AS last_volume,
    max(drop_id) AS last_drop_id, min(search_volume) AS min_volume, max(search_volume) AS max_volume
FROM reports
GROUP BY market, keywords, period
HAVING count(DISTINCT search_volume) > 1
