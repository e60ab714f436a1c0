SELECT drop_id, market, feed, row_no, written AS as_written, keywords FROM feed_rows
