p AS (SELECT rp.delivery_id, s.employee_id, s.department FROM stg s JOIN run_pairs rp ON s.delivery_id = rp.prev_id WHERE s.is_active),
d AS (SELECT s.delivery_id, s.employee_id, s.department FROM stg s JOIN run_pairs rp ON s.delivery_id = rp.delivery_id WHERE s.is_active),
sides AS (
    SELECT p.delivery_id, p.department, 1 AS opening, 0 AS joiners, 0 AS moved_in, (d.employee_id IS NULL)::INT AS leavers,
           coalesce(d.department <> p.department, false)::INT AS moved_out, 0 AS closing
    FROM p LEFT JOIN d USING (delivery_id, employee_id)
    UNION ALL
    SELECT d.delivery_id, d.department, 0, (p.employee_id IS NULL)::INT, coalesce(d.department <> p.department, false)::INT, 0, 0, 1
    FROM d LEFT JOIN p USING (delivery_id, employee_id)
)
SELECT delivery_id, department, sum(opening)::BIGINT AS opening, sum(joiners)::BIGINT AS joiners, sum(moved_in)::BIGINT AS moved_in,
       sum(leavers)::BIGINT AS leavers, sum(moved_out)::BIGINT AS moved_out, sum(closing)::BIGINT AS closing
FROM sides GROUP BY ALL
