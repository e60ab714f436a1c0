WITH folded AS (
    SELECT h.* REPLACE (
        lower(keywords) AS keywords, coalesce(strftime(make_date(2000, month_no, 1), '%b'), month) AS month,
            date::DATE AS date
    ), to_json([h.keywords, h.month])::VARCHAR AS spelling
    FROM volume_history h LEFT JOIN month_numbers ON abbreviation = lower(month)
)
SELECT * EXCLUDE (spelling), count(*) OVER same_key AS merged_rows, count(DISTINCT spelling) OVER same_key AS spellings
FROM folded
WINDOW same_key AS (PARTITION BY {dims}, month, year)
QUALIFY row_no = max(row_no) OVER same_key
