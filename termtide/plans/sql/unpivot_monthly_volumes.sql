SELECT drop_id, market, row_no, position, keywords, month, year, period AS date, search_volume FROM month_cells
