SELECT drop_id, market, catalog_row_no, keywords, month, year FROM offers
