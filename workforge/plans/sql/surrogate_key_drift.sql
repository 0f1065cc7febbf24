SELECT d.delivery_id, d.employee_id, p.employee_sk AS old_sk, d.employee_sk AS new_sk,
       p.email IS NOT DISTINCT FROM d.email AS same_clean_email
FROM stg d JOIN run_pairs rp ON d.delivery_id = rp.delivery_id
JOIN stg p ON p.delivery_id = rp.prev_id AND p.employee_id = d.employee_id
WHERE p.employee_sk IS DISTINCT FROM d.employee_sk
