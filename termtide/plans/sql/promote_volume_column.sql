SELECT drop_id, market, feed, row_no, volume_header, cell AS volume_cell, search_volume FROM feed_rows
