WITH sides AS (
    SELECT drop_id, market, keywords, p.row_no AS p_row, s.row_no AS s_row, p.search_volume AS p_volume,
        s.search_volume AS s_volume
    FROM (FROM last_rows_per_feed WHERE feed = 'primary') p
    FULL JOIN (FROM last_rows_per_feed WHERE feed = 'secondary') s USING (drop_id, market, keywords)
    WHERE keywords IS NOT NULL
)
SELECT drop_id, market,
    count(p_row) FILTER (s_row IS NULL) AS primary_only,
    count(s_row) FILTER (p_row IS NULL) AS secondary_only,
    count(p_row) FILTER (s_row IS NOT NULL) AS in_both,
    count(p_volume) FILTER (s_volume IS NOT NULL) AS compared,
    count(*) FILTER (p_volume = s_volume) AS agreeing,
    count(p_volume) FILTER (s_row IS NOT NULL AND s_volume IS NULL) AS erased,
    sum(abs(p_volume::HUGEINT - s_volume))
        / nullif(sum(abs(p_volume::HUGEINT)) FILTER (s_volume IS NOT NULL), 0) AS relative_gap
FROM deliveries LEFT JOIN sides USING (drop_id, market)
WHERE paired
GROUP BY drop_id, market
