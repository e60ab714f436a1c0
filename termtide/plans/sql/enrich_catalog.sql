SELECT drop_id, market, catalog_row_no, {dims}, feed, feed_row_no, search_volume FROM offers
