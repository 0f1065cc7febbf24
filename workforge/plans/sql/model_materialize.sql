SELECT 'stg_employees' AS model, 'view' AS materialized, CAST(count(*) AS BIGINT) AS rows FROM stg
UNION ALL SELECT 'employees_enriched', 'inlined', count(*) FROM enriched
UNION ALL SELECT 'fct_employees_active', 'table', count(*) FROM fact
