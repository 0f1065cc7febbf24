SELECT delivery_id, region, CAST(count(DISTINCT employee_id) AS BIGINT) AS approx_employees
FROM scan GROUP BY delivery_id, region
