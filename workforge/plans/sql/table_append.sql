SELECT CAST(count(*) AS BIGINT) AS rows_created, CAST(count(*) AS BIGINT) AS rows_appended, CAST(2 * count(*) AS BIGINT) AS rows_after
FROM check_runs
