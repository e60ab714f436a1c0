SELECT {dims}, month, year, date, search_volume, note FROM refreshed
