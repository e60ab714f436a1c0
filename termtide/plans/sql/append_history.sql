SELECT {dims}, month, year, date, search_volume, drop_id, market, feed, feed_row_no FROM added
