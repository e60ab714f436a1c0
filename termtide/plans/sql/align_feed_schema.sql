SELECT drop_id, market, feed, row_no, written AS keywords, search_volume, volume_header FROM feed_rows
WHERE feed = 'secondary'
