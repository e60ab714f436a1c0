-- Without the message, whose wording is free.
SELECT file_id, fault, drop_id, feed, market FROM file_faults JOIN visible_files USING (file_id)
