mk AS (SELECT rp.delivery_id, coalesce((SELECT max(updated_at) FROM fact f WHERE f.delivery_id = rp.prev_id),
                                        TIMESTAMP '1900-01-01 00:00:00') AS mark FROM run_pairs rp)
SELECT f.delivery_id, f.employee_id, f.updated_at, mk.mark FROM fact f JOIN mk USING (delivery_id) WHERE f.updated_at > mk.mark
