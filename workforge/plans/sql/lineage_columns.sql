SELECT delivery_id, file_id, line_no, _source_region, _source_file, _ingested_at FROM landed
