span AS (SELECT min(d.delivery_date) AS first, max(d.delivery_date) AS last FROM deliveries d JOIN loaded USING (delivery_id)),
hired AS (
    SELECT employee_id, hire_date FROM stg JOIN loaded USING (delivery_id)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY load_seq DESC) = 1
),
points AS (
    SELECT employee_id, CAST(hire_date + to_years(CAST(n AS INTEGER)) AS DATE) AS anniversary, n AS years
    FROM hired, range(1, 100) r(n), span
    WHERE CAST(hire_date + to_years(CAST(n AS INTEGER)) AS DATE) BETWEEN first AND last
)
SELECT employee_id, anniversary, years, department, salary FROM (
    SELECT p.*, h.department, h.salary, h.is_active FROM points p JOIN history h USING (employee_id)
    WHERE h.valid_from <= p.anniversary AND (h.valid_to IS NULL OR p.anniversary < h.valid_to)
    QUALIFY row_number() OVER (PARTITION BY employee_id, anniversary ORDER BY valid_from DESC, valid_to DESC NULLS FIRST) = 1
) WHERE is_active
