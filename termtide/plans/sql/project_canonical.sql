SELECT {dims}, month, year, date, search_volume FROM monthly_update
