c AS (
    SELECT l.delivery_id,
        count(r.employee_id) FILTER (WHERE r.delivery_id IS NOT NULL) AS n,
        count(*) FILTER (WHERE r.delivery_id IS NOT NULL AND r.employee_id IS NULL) AS id_nulls,
        count(*) FILTER (WHERE r.delivery_id IS NOT NULL AND r.email IS NULL) AS email_nulls,
        count(*) FILTER (WHERE r.delivery_id IS NOT NULL AND r.updated_at IS NULL) AS ts_nulls
    FROM loaded l LEFT JOIN raw r USING (delivery_id) GROUP BY l.delivery_id
)
SELECT 'raw_employees' AS table_name, col AS column_name, delivery_id, CAST(v AS BIGINT) AS failing_rows, v = 0 AS passed
FROM (SELECT delivery_id, 'employee_id' AS col, id_nulls AS v FROM c
      UNION ALL SELECT delivery_id, 'email', email_nulls FROM c
      UNION ALL SELECT delivery_id, 'updated_at', ts_nulls FROM c)
