SELECT market, row_no, {dims} FROM entries
