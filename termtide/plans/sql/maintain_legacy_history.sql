WITH guards AS (
    SELECT market,
        list_contains(header, 'English Full Segment Specific Name') AS english,
        list_contains(header, 'Local Full Segment Name') AS native
    FROM sheets
    WHERE (NOT english OR list_contains(header, 'English Full Segment Name'))
        AND (NOT native OR list_contains(header, 'Local Full Segment Specific Name'))
),
guarded AS (
    SELECT e.* EXCLUDE (row_no, written) REPLACE (
        if(english, english_full_segment_name, '-') AS english_full_segment_name,
        if(native, local_full_segment_specific_name, '-') AS local_full_segment_specific_name
    )
    FROM entries e JOIN guards USING (market)
),
guarded_offers AS (
    SELECT e.*, d.drop_id, d.month, d.year, d.period AS date, r.search_volume
    FROM deliveries d JOIN guarded e USING (market)
    LEFT JOIN last_rows r ON r.drop_id = d.drop_id AND r.market = d.market
        AND r.keywords IS NOT DISTINCT FROM e.keywords
),
loaded AS (
    SELECT * FROM (
        SELECT *, 'history' AS origin FROM stored UNION ALL BY NAME SELECT *, 'load' AS origin FROM guarded_offers
    )
    QUALIFY row_number() OVER (PARTITION BY {dims}, month, year ORDER BY drop_id NULLS FIRST, market DESC) = 1
),
present AS (
    SELECT to_json([{dims}])::VARCHAR AS series, year, month_no
    FROM loaded JOIN month_numbers ON abbreviation = lower(month)
),
earlier AS (
    SELECT drop_id, market, position, keywords AS reported, period, search_volume
    FROM month_cells SEMI JOIN last_rows_per_feed USING (file_id, row_no)
    WHERE position < 13 AND search_volume IS NOT NULL
),
backfilled AS (
    SELECT {dims}, strftime(period, '%b') AS month, year, period AS date, search_volume, drop_id, 'backfill' AS origin
    FROM (
        SELECT r.*, {dims}, to_json([{dims}])::VARCHAR AS series, year(period) AS year, month(period) AS month_no
        FROM earlier r JOIN guarded e ON e.market = r.market AND e.keywords IS NOT DISTINCT FROM reported
    ) ANTI JOIN present USING (series, year, month_no)
    QUALIFY row_number() OVER (PARTITION BY series, period ORDER BY drop_id DESC, market DESC, position DESC) = 1
),
newest AS (
    SELECT to_json([{dims}, month, year::VARCHAR])::VARCHAR AS id, search_volume AS newest_volume
    FROM guarded_offers WHERE search_volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_id DESC, market DESC) = 1
)
SELECT {dims}, month, year, date, coalesce(newest_volume, h.search_volume) AS search_volume, note, origin, drop_id,
    coalesce(newest_volume, h.search_volume) IS DISTINCT FROM h.search_volume AS restated
FROM (FROM loaded UNION ALL BY NAME FROM backfilled) h
LEFT JOIN newest ON id = to_json([{dims}, month, year::VARCHAR])::VARCHAR
