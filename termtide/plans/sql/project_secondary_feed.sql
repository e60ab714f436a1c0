SELECT file_id, 'secondary' AS feed, row_no,
    CASE WHEN cells[2] NOT IN (SELECT word FROM missing_words) THEN cells[2] END AS keywords,
    CASE WHEN cells[5] NOT IN (SELECT word FROM missing_words) THEN cells[5] END AS volume_cell
FROM secondary_feed
