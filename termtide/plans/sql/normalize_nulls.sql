SELECT file_id, row_no,
    list_transform(cells, lambda cell: CASE WHEN NOT list_contains(missing, cell) THEN cell END) AS cells
FROM (SELECT *, (SELECT list(word) FROM missing_words) AS missing FROM primary_feed)
