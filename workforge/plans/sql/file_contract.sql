SELECT delivery_id, file_id, file_name, status, missing, row_count, null_ids FROM contract_status
