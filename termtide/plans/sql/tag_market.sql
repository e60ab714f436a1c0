SELECT file_id, file_name, drop_id, market, feed, row_no, written AS keywords FROM delivered_rows
