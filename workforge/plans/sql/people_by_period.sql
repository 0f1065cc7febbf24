worked AS (
    SELECT f.delivery_id AS from_delivery, t.delivery_id AS to_delivery, s.department, s.employee_id
    FROM loaded f JOIN loaded t ON f.load_seq <= t.load_seq
    JOIN loaded d ON d.load_seq BETWEEN f.load_seq AND t.load_seq
    JOIN stg s ON s.delivery_id = d.delivery_id AND s.is_active
)
SELECT from_delivery, to_delivery, department, count(DISTINCT employee_id) AS people
FROM worked GROUP BY GROUPING SETS ((from_delivery, to_delivery, department), (from_delivery, to_delivery))
