SELECT * REPLACE (date::DATE AS date) FROM volume_history
