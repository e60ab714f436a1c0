SELECT market, feed, row_no, drop_id, written AS keywords, search_volume, volume_header
FROM merged_rows JOIN (SELECT market, max(drop_id) AS drop_id FROM deliveries GROUP BY market) USING (market, drop_id)
