multi AS (
    SELECT delivery_id, employee_id, list_sort(list_distinct(list(_source_region))) AS regions,
           CAST(count(*) AS BIGINT) AS rows
    FROM raw_input GROUP BY delivery_id, employee_id
    HAVING count(DISTINCT _source_region) > 1
)
SELECT m.delivery_id, m.employee_id, m.regions, m.rows, r._source_region AS winner_region
FROM multi m LEFT JOIN raw r USING (delivery_id, employee_id)
