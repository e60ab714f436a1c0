SELECT drop_id, market, period,
    count(catalog_row_no) AS entries,
    count(search_volume) FILTER (o.feed = 'primary') AS from_primary,
    count(search_volume) FILTER (o.feed = 'secondary') AS from_secondary,
    count(feed_row_no) - count(search_volume) AS blank,
    count(catalog_row_no) - count(feed_row_no) AS unmatched,
    count(search_volume) / nullif(count(catalog_row_no), 0) AS coverage
FROM deliveries LEFT JOIN offers o USING (drop_id, market)
GROUP BY drop_id, market, period
