SELECT 'deliveries' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM deliveries
UNION ALL SELECT 'department_targets', count(*) FROM department_targets
UNION ALL SELECT 'extract_files', count(*) FROM extract_files
UNION ALL SELECT 'extract_lines', count(*) FROM extract_lines
UNION ALL SELECT 'check_runs', count(*) FROM check_runs
