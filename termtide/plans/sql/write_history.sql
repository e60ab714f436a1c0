SELECT make_date(CASE WHEN year BETWEEN 1900 AND 9999 THEN year END, month_no, 1) AS period,
    count(*) AS row_count, count(drop_id) AS loaded_rows, sum(search_volume)::BIGINT AS total_volume
FROM refreshed LEFT JOIN month_numbers ON abbreviation = lower(month)
GROUP BY ALL
