SELECT delivery_id, file_id, region, row_count FROM contract_status WHERE status = 'ok'
