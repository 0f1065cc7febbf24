SELECT l.delivery_id,
       CAST((SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id
             AND x.hire_date > CAST(timezone('UTC', l.run_ts) AS DATE)) AS BIGINT) AS failing_rows,
       (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id
             AND x.hire_date > CAST(timezone('UTC', l.run_ts) AS DATE)) = 0 AS passed
FROM loaded l
