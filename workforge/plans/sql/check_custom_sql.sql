v AS (
    SELECT 'warnings_missing' AS check_name, (SELECT count(*) FROM check_runs WHERE warnings IS NULL) AS n
    UNION ALL SELECT 'over_passed', (SELECT count(*) FROM check_runs WHERE passed > total_checks)
    UNION ALL SELECT 'retried_runs', (SELECT count(*) FROM (SELECT run_id FROM check_runs GROUP BY run_id HAVING count(*) > 1) t)
    UNION ALL SELECT 'empty_result', coalesce((SELECT total_checks FROM check_runs WHERE 1 = 0), 0)
)
SELECT check_name, CAST(n AS BIGINT) AS failing_rows, n = 0 AS passed FROM v
