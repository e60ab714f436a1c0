WITH earlier AS (
    SELECT drop_id, market, position, keywords AS reported, period, search_volume
    FROM month_cells SEMI JOIN last_rows_per_feed USING (file_id, row_no)
    WHERE position < 13 AND search_volume IS NOT NULL
),
candidates AS (
    SELECT r.*, {dims}, to_json([{dims}])::VARCHAR AS series
    FROM earlier r JOIN entries e ON e.market = r.market AND e.keywords IS NOT DISTINCT FROM reported
)
SELECT {dims}, strftime(period, '%b') AS month, year(period) AS year, period AS date, search_volume, drop_id
FROM candidates ANTI JOIN observations USING (series, period)
QUALIFY row_number() OVER (PARTITION BY series, period ORDER BY drop_id DESC, market DESC, position DESC) = 1
