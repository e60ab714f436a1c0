SELECT * REPLACE (date::DATE AS date) FROM volume_history
UNION ALL BY NAME
SELECT {dims}, month, year, date, search_volume, drop_id, market FROM monthly_update
