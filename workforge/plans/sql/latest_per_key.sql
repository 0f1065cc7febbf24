SELECT delivery_id, employee_id, email, hire_date, updated_at, is_active, department, salary,
       cost_center, remarks, _source_region, _source_file, _ingested_at
FROM landed_parsed
QUALIFY row_number() OVER (
    PARTITION BY employee_id
    ORDER BY updated_at DESC NULLS FIRST, _source_file DESC NULLS LAST, _source_folder DESC NULLS LAST,
             email DESC NULLS LAST, hire_date DESC NULLS LAST, is_active DESC NULLS LAST,
             department DESC NULLS LAST, salary DESC NULLS LAST, cost_center DESC NULLS LAST,
             remarks DESC NULLS LAST, file_id DESC, line_no DESC) = 1
