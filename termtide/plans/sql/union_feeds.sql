SELECT drop_id, market, feed, row_no, written AS keywords, search_volume, volume_header, period FROM feed_rows
