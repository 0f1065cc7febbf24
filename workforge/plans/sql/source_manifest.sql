SELECT delivery_id, file_id, folder, file_name, region FROM manifest
