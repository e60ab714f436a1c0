WITH undone AS (
    SELECT coalesce(
        (SELECT min(a.drop_id) FROM deliveries a JOIN deliveries b USING (market, period) WHERE a.drop_id < b.drop_id),
        (SELECT min(drop_id) FROM feed_files ANTI JOIN faulty_drops USING (drop_id))
    ) AS drop_id
),
held AS (
    SELECT *, to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id,
        coalesce(drop_id = (FROM undone), false) AS taken
    FROM refreshed
),
successors AS (
    SELECT to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id, drop_id, search_volume
    FROM offers ANTI JOIN undone USING (drop_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_id, market DESC) = 1
)
SELECT {dims}, month, year, date, if(taken, s.search_volume, h.search_volume) AS search_volume, note,
    if(taken, s.drop_id, h.drop_id) AS drop_id,
    CASE WHEN NOT taken THEN 'kept' WHEN s.drop_id IS NULL THEN 'removed' ELSE 'replaced' END AS action,
    h.search_volume AS previous_volume
FROM held h LEFT JOIN successors s USING (id)
