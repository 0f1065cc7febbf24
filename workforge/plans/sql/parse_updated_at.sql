SELECT file_id, line_no, updated_at AS updated_at_text, CAST(updated_at AS TIMESTAMP) AS updated_at FROM landed
