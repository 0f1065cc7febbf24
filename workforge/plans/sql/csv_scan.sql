SELECT file_id, line_no, employee_id, email, hire_date, updated_at, is_active, department, salary, cost_center, remarks
FROM scan
