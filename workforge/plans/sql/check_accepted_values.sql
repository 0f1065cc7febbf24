e AS (SELECT l.delivery_id, (SELECT count(DISTINCT salary_vs_target) FROM enriched x WHERE x.delivery_id = l.delivery_id
        AND salary_vs_target NOT IN ('above_target', 'below_target', 'no_target')) AS v FROM loaded l),
f AS (SELECT l.delivery_id, (SELECT count(DISTINCT salary_vs_target) FROM fact x WHERE x.delivery_id = l.delivery_id
        AND salary_vs_target NOT IN ('above_target', 'below_target', 'no_target')) AS v FROM loaded l),
r AS (SELECT l.delivery_id, (SELECT count(DISTINCT is_active) FROM raw x WHERE x.delivery_id = l.delivery_id
        AND is_active NOT IN ('true', 'false')) AS v FROM loaded l)
SELECT 'employees_enriched' AS table_name, 'salary_vs_target' AS column_name, delivery_id, CAST(v AS BIGINT) AS failing_rows, v = 0 AS passed FROM e
UNION ALL SELECT 'fct_employees_active', 'salary_vs_target', delivery_id, CAST(v AS BIGINT), v = 0 FROM f
UNION ALL SELECT 'raw_employees', 'is_active', delivery_id, CAST(v AS BIGINT), v = 0 FROM r
