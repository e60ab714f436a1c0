SELECT file_id, drop_id, market, volume_header, month, year, period AS date FROM primary_files
