SELECT {dims}, month, year, count(*) AS copies, max(row_no) AS kept_row_no, kept_volume,
    min(search_volume) AS min_volume, max(search_volume) AS max_volume,
    count(search_volume) FILTER (search_volume IS DISTINCT FROM kept_volume) AS lost_volumes
FROM (
    SELECT *, first_value(search_volume) OVER (PARTITION BY {dims}, month, year ORDER BY row_no DESC) AS kept_volume
    FROM volume_history
)
GROUP BY {dims}, month, year, kept_volume
HAVING count(*) > 1
