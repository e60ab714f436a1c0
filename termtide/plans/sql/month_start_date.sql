SELECT row_no, month, year, period FROM history_rows
