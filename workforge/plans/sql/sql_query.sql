SELECT delivery_id, count(*) AS files, count(header) AS files_with_header FROM extract_files GROUP BY delivery_id
