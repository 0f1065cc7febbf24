SELECT r.delivery_id, r.employee_id, r.email, s.employee_sk FROM raw r JOIN stg s USING (delivery_id, employee_id)
