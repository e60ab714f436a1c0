WITH labels AS (
    SELECT {dims}, to_json([{dims}])::VARCHAR AS series,
        to_json([bank, segment, country, language, keywords])::VARCHAR AS id
    FROM entries QUALIFY row_number() OVER (PARTITION BY id ORDER BY market DESC, row_no DESC) = 1
),
observed AS (
    SELECT *, to_json([bank, segment, country, language, lower(keywords)])::VARCHAR AS id FROM observations
),
restated AS (
    SELECT l.* EXCLUDE (series, id), period, row_no, search_volume, l.series <> o.series AS relabeled
    FROM observed o JOIN labels l ON l.id = o.id
    UNION ALL
    SELECT {dims}, period, row_no, search_volume, false FROM observed ANTI JOIN labels USING (id)
)
SELECT * FROM restated QUALIFY row_number() OVER (PARTITION BY {dims}, period ORDER BY row_no DESC) = 1
