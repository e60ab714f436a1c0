SELECT drop_id,
    CASE WHEN drop_id IN (SELECT drop_id FROM faulty_drops) THEN 'rejected' ELSE 'loaded' END AS status,
    coalesce(offered_keys, 0) AS offered,
    coalesce(added_keys, 0) AS added,
    coalesce(offered_keys, 0) - coalesce(added_keys, 0) AS skipped,
    ((SELECT count(*) FROM stored) + sum(coalesce(added_keys, 0)) OVER (ORDER BY drop_id))::BIGINT AS history_rows
FROM (SELECT DISTINCT drop_id FROM feed_files)
LEFT JOIN (SELECT drop_id, count(DISTINCT ({dims}, month, year)) AS offered_keys FROM offers GROUP BY ALL)
    USING (drop_id)
LEFT JOIN (SELECT drop_id, count(*) AS added_keys FROM added GROUP BY ALL) USING (drop_id)
