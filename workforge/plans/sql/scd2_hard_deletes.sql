SELECT employee_id, valid_from, valid_to, deleted_in AS delivery_id FROM history_versions WHERE closed_by = 'delete'
