SELECT delivery_id, employee_id, hire_date, CAST(timezone('UTC', loaded_at) AS DATE) AS as_of, years_of_service FROM fact
