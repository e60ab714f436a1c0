SELECT * FROM (
    SELECT row_no,
        unnest([
            if(period IS NULL, 'no_period', NULL),
            if(date IS NULL, 'no_date', NULL),
            if(date::DATE <> period, 'wrong_date', NULL),
            if(date::TIME <> TIME '00:00', 'timed_date', NULL),
            if(list_count([bank, segment, keywords_grouping, keywords, country, language]) < 6, 'blank_dimension',
                NULL),
            if(keywords <> lower(keywords), 'keyword_case', NULL),
            if(search_volume < 0, 'negative_volume', NULL),
            if(row_no < max(row_no) OVER (PARTITION BY series, month, year), 'superseded', NULL)
        ]) AS problem,
        country, keywords, month, year
    FROM history_rows
)
WHERE problem IS NOT NULL
