SELECT file_id, 'primary' AS feed, row_no,
    CASE WHEN cells[1] NOT IN (SELECT word FROM missing_words) THEN cells[1] END AS keywords,
    CASE WHEN cells[14] NOT IN (SELECT word FROM missing_words) THEN cells[14] END AS volume_cell
FROM primary_feed
