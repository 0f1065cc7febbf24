cells AS (
    SELECT delivery_id, region, 'employee_id' AS column_name, employee_id AS token FROM fields
    UNION ALL SELECT delivery_id, region, 'email', email FROM fields
    UNION ALL SELECT delivery_id, region, 'hire_date', hire_date FROM fields
    UNION ALL SELECT delivery_id, region, 'updated_at', updated_at FROM fields
    UNION ALL SELECT delivery_id, region, 'is_active', is_active FROM fields
    UNION ALL SELECT delivery_id, region, 'department', department FROM fields
    UNION ALL SELECT delivery_id, region, 'salary', salary FROM fields
    UNION ALL SELECT delivery_id, region, 'cost_center', cost_center FROM fields
    UNION ALL SELECT delivery_id, region, 'remarks', remarks FROM fields
)
SELECT delivery_id, region, column_name, token, CAST(count(*) AS BIGINT) AS fields
FROM cells, null_tokens
WHERE list_contains(t, token)
GROUP BY delivery_id, region, column_name, token
