SELECT file_path, line_no, entity, reason, line_text FROM checked_record WHERE reason IS NOT NULL
