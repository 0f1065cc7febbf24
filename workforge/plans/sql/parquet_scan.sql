SELECT delivery_id, file_id, line_no, employee_id, email, hire_date, updated_at, is_active, department, salary,
       cost_center, remarks, _source_region, _source_file, _ingested_at
FROM raw_input
