SELECT r.drop_id, r.market, r.feed, r.row_no, r.written AS keywords, r.search_volume,
    w.feed AS winner_feed, w.row_no AS winner_row_no, w.search_volume AS winner_volume,
    CASE WHEN r.feed <> w.feed THEN 'other_feed'
        WHEN r.written <> w.written THEN 'case_variant' ELSE 'repeat' END AS reason,
    r.search_volume IS NOT NULL AND w.search_volume IS NULL AS erased
FROM feed_rows r
JOIN last_rows w ON w.drop_id = r.drop_id AND w.market = r.market AND w.keywords IS NOT DISTINCT FROM r.keywords
WHERE r.feed <> w.feed OR r.row_no <> w.row_no
