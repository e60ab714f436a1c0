WITH firsts AS (
    SELECT drop_id, market, file_id AS primary_file_id, count(row_no) AS primary_rows
    FROM visible_files LEFT JOIN primary_feed USING (file_id) WHERE feed = 'primary' GROUP BY ALL
),
seconds AS (
    SELECT drop_id, market, file_id AS secondary_file_id, count(row_no) AS secondary_rows
    FROM visible_files LEFT JOIN secondary_feed USING (file_id) WHERE feed = 'secondary' GROUP BY ALL
)
SELECT drop_id, market,
    CASE WHEN primary_file_id IS NULL THEN 'secondary_only'
        WHEN secondary_file_id IS NULL THEN 'primary_only' ELSE 'paired'
    END AS state,
    primary_file_id, secondary_file_id, primary_rows, secondary_rows
FROM firsts FULL JOIN seconds USING (drop_id, market)
