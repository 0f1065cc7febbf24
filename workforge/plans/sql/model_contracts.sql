rules AS (
    SELECT l.delivery_id, 1 AS position, 'raw__employee_id__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_id IS NULL) FROM raw x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 2 AS position, 'raw__email__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.email IS NULL) FROM raw x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 3 AS position, 'raw__updated_at__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.updated_at IS NULL) FROM raw x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 4 AS position, 'targets__department__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.department IS NULL) FROM department_targets x WHERE TRUE) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 5 AS position, 'targets__department__unique' AS check_name, 'error' AS severity, (SELECT count(*) FROM (SELECT x.department FROM department_targets x WHERE TRUE AND x.department IS NOT NULL GROUP BY x.department HAVING count(*) > 1)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 6 AS position, 'targets__target_avg_salary__non_negative' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.target_avg_salary < 0) FROM department_targets x WHERE TRUE) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 7 AS position, 'targets__target_headcount__non_negative' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.target_headcount < 0) FROM department_targets x WHERE TRUE) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 8 AS position, 'stg__employee_sk__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_sk IS NULL) FROM stg x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 9 AS position, 'stg__employee_id__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_id IS NULL) FROM stg x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 10 AS position, 'stg__email__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.email IS NULL) FROM stg x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 11 AS position, 'stg__updated_at__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.updated_at IS NULL) FROM stg x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 12 AS position, 'stg__is_active__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.is_active IS NULL) FROM stg x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 13 AS position, 'stg__employee_sk__unique' AS check_name, 'error' AS severity, (SELECT count(*) FROM (SELECT x.employee_sk FROM stg x WHERE x.delivery_id = l.delivery_id AND x.employee_sk IS NOT NULL GROUP BY x.employee_sk HAVING count(*) > 1)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 14 AS position, 'stg__employee_id__unique' AS check_name, 'error' AS severity, (SELECT count(*) FROM (SELECT x.employee_id FROM stg x WHERE x.delivery_id = l.delivery_id AND x.employee_id IS NOT NULL GROUP BY x.employee_id HAVING count(*) > 1)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 15 AS position, 'stg__salary__non_negative' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.salary < 0) FROM stg x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 16 AS position, 'enriched__employee_sk__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_sk IS NULL) FROM enriched x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 17 AS position, 'enriched__salary_vs_target__accepted_values' AS check_name, 'error' AS severity, (SELECT count(DISTINCT x.salary_vs_target) FROM enriched x WHERE x.delivery_id = l.delivery_id AND x.salary_vs_target NOT IN ('above_target', 'below_target', 'no_target')) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 18 AS position, 'fct__employee_sk__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_sk IS NULL) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 19 AS position, 'fct__employee_id__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_id IS NULL) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 20 AS position, 'fct__email__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.email IS NULL) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 21 AS position, 'fct__hire_date__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.hire_date IS NULL) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 22 AS position, 'fct__loaded_at__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.loaded_at IS NULL) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 23 AS position, 'fct__employee_id__unique' AS check_name, 'error' AS severity, (SELECT count(*) FROM (SELECT x.employee_id FROM fact x WHERE x.delivery_id = l.delivery_id AND x.employee_id IS NOT NULL GROUP BY x.employee_id HAVING count(*) > 1)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 24 AS position, 'fct__department__relationships' AS check_name, 'error' AS severity, (SELECT count(*) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.department IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.delivery_id = x.delivery_id AND d.department = x.department)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 25 AS position, 'fct__salary__non_negative' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.salary < 0) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 26 AS position, 'fct__years_of_service__non_negative' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.years_of_service < 0) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 27 AS position, 'fct__salary_vs_target__accepted_values' AS check_name, 'error' AS severity, (SELECT count(DISTINCT x.salary_vs_target) FROM fact x WHERE x.delivery_id = l.delivery_id AND x.salary_vs_target NOT IN ('above_target', 'below_target', 'no_target')) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 28 AS position, 'fct__no_future_hires' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.hire_date > CAST(timezone('UTC', l.run_ts) AS DATE)) FROM fact x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 29 AS position, 'dim__department_sk__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.department_sk IS NULL) FROM dim x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 30 AS position, 'dim__department__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.department IS NULL) FROM dim x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 31 AS position, 'dim__department_sk__unique' AS check_name, 'error' AS severity, (SELECT count(*) FROM (SELECT x.department_sk FROM dim x WHERE x.delivery_id = l.delivery_id AND x.department_sk IS NOT NULL GROUP BY x.department_sk HAVING count(*) > 1)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 32 AS position, 'dim__department__unique' AS check_name, 'error' AS severity, (SELECT count(*) FROM (SELECT x.department FROM dim x WHERE x.delivery_id = l.delivery_id AND x.department IS NOT NULL GROUP BY x.department HAVING count(*) > 1)) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 33 AS position, 'headcount__hired_month__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.hired_month IS NULL) FROM headcount x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 34 AS position, 'headcount__department__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.department IS NULL) FROM headcount x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 35 AS position, 'headcount__headcount__non_negative' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.headcount < 0) FROM headcount x WHERE x.delivery_id = l.delivery_id) AS n FROM loaded l
    UNION ALL
    SELECT l.delivery_id, 36 AS position, 'snp__employee_id__not_null' AS check_name, 'error' AS severity, (SELECT count(*) FILTER (WHERE x.employee_id IS NULL) FROM history_versions x WHERE x.opened_seq <= l.load_seq) AS n FROM loaded l
)
SELECT delivery_id, CAST(position AS INTEGER) AS position, check_name, severity, CAST(n AS BIGINT) AS failing_rows, n = 0 AS passed FROM rules
