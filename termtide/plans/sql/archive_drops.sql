SELECT drop_id, market, 'load' AS action, offered,
    coalesce(added_keys, 0) AS taken,
    offered - coalesce(added_keys, 0) AS refused
FROM (SELECT drop_id, market, count(DISTINCT ({dims}, month, year)) AS offered FROM offers GROUP BY ALL)
LEFT JOIN (SELECT drop_id, market, count(*) AS added_keys FROM added GROUP BY ALL) USING (drop_id, market)
