SELECT delivery_id, count(*) AS rows, count(*) FILTER (WHERE is_active AND salary >= 0) AS kept,
       count(*) - count(*) FILTER (WHERE is_active AND salary >= 0) AS dropped
FROM enriched GROUP BY delivery_id
