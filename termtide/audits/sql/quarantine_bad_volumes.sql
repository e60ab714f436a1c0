SELECT drop_id, market, feed, row_no, written AS keywords, cell, reason FROM feed_rows WHERE reason IS NOT NULL
