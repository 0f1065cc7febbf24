v AS (
    SELECT 1 AS position, 'warnings_missing' AS check_name, 'error' AS severity, (SELECT count(*) FROM check_runs WHERE warnings IS NULL) AS n
    UNION ALL SELECT 2, 'over_passed', 'error', (SELECT count(*) FROM check_runs WHERE passed > total_checks)
    UNION ALL SELECT 3, 'retried_runs', 'error', (SELECT count(*) FROM (SELECT run_id FROM check_runs GROUP BY run_id HAVING count(*) > 1) t)
    UNION ALL SELECT 4, 'empty_result', 'error', 0
    UNION ALL SELECT 5, 'late_files', 'warn', (SELECT count(*) FROM extract_files f JOIN deliveries d ON f.delivery_id = d.delivery_id WHERE f.delivered_at > d.run_ts)
    UNION ALL SELECT 6, 'missing_table', 'error', -1
)
SELECT CAST(NULL AS BIGINT) AS delivery_id, CAST(position AS INTEGER) AS position, check_name, severity, CAST(n AS BIGINT) AS failing_rows, n = 0 AS passed FROM v
