-- Shared definitions of the workforce pipeline, as common table expressions.
-- Discovered extract files: names matching employees_*.csv; region = stem after the first underscore.
manifest AS (
    SELECT delivery_id, file_id, folder, file_name, header, delivered_at,
           CASE WHEN contains(regexp_replace(file_name, '\.csv$', ''), '_')
                THEN regexp_extract(regexp_replace(file_name, '\.csv$', ''), '^[^_]*_(.*)$', 1)
                ELSE 'unknown' END AS region
    FROM extract_files
    WHERE regexp_full_match(file_name, 'employees_.*\.csv')
),
-- Each record split into unquoted fields, with its file's header names.
records AS (
    SELECT l.file_id, l.line_no, m.delivery_id, m.folder, m.file_name, m.region,
           list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS vals,
           coalesce(string_split(m.header, ','), []) AS names
    FROM extract_lines l JOIN manifest m USING (file_id)
),
fields AS (
    SELECT file_id, line_no, delivery_id, folder, file_name, region,
        CASE WHEN list_contains(names, 'employee_id') THEN vals[list_position(names, 'employee_id')] END AS employee_id,
        CASE WHEN list_contains(names, 'email') THEN vals[list_position(names, 'email')] END AS email,
        CASE WHEN list_contains(names, 'hire_date') THEN vals[list_position(names, 'hire_date')] END AS hire_date,
        CASE WHEN list_contains(names, 'updated_at') THEN vals[list_position(names, 'updated_at')] END AS updated_at,
        CASE WHEN list_contains(names, 'is_active') THEN vals[list_position(names, 'is_active')] END AS is_active,
        CASE WHEN list_contains(names, 'department') THEN vals[list_position(names, 'department')] END AS department,
        CASE WHEN list_contains(names, 'salary') THEN vals[list_position(names, 'salary')] END AS salary,
        CASE WHEN list_contains(names, 'cost_center') THEN vals[list_position(names, 'cost_center')] END AS cost_center,
        CASE WHEN list_contains(names, 'remarks') THEN vals[list_position(names, 'remarks')] END AS remarks
    FROM records
),
null_tokens AS (
    SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'] AS t
),
scan AS (
    SELECT file_id, line_no, delivery_id, folder, file_name, region,
        CASE WHEN list_contains(t, employee_id) THEN NULL ELSE employee_id END AS employee_id,
        CASE WHEN list_contains(t, email) THEN NULL ELSE email END AS email,
        CASE WHEN list_contains(t, hire_date) THEN NULL ELSE hire_date END AS hire_date,
        CASE WHEN list_contains(t, updated_at) THEN NULL ELSE updated_at END AS updated_at,
        CASE WHEN list_contains(t, is_active) THEN NULL ELSE is_active END AS is_active,
        CASE WHEN list_contains(t, department) THEN NULL ELSE department END AS department,
        CASE WHEN list_contains(t, salary) THEN NULL ELSE salary END AS salary,
        CASE WHEN list_contains(t, cost_center) THEN NULL ELSE cost_center END AS cost_center,
        CASE WHEN list_contains(t, remarks) THEN NULL ELSE remarks END AS remarks
    FROM fields, null_tokens
),
contract AS (
    SELECT m.delivery_id, m.file_id, m.folder, m.file_name, m.region, m.delivered_at,
        list_sort(list_filter(['employee_id', 'email', 'hire_date', 'updated_at', 'is_active', 'department', 'salary'],
                              lambda c: NOT list_contains(coalesce(string_split(m.header, ','), []), c))) AS missing,
        CAST(coalesce(s.n_rows, 0) AS BIGINT) AS row_count,
        CAST(CASE WHEN list_contains(coalesce(string_split(m.header, ','), []), 'employee_id')
                  THEN coalesce(s.null_keys, 0) END AS BIGINT) AS null_ids
    FROM manifest m
    LEFT JOIN (SELECT file_id, count(*) AS n_rows, count(*) FILTER (WHERE employee_id IS NULL) AS null_keys
               FROM scan GROUP BY file_id) s USING (file_id)
),
contract_status AS (
    SELECT *, CASE WHEN len(missing) > 0 THEN 'missing_columns'
                   WHEN row_count = 0 THEN 'no_rows'
                   WHEN null_ids > 0 THEN 'null_employee_id'
                   ELSE 'ok' END AS status
    FROM contract
),
-- Deliveries whose files all pass, numbered in run order.
loaded AS (
    SELECT d.delivery_id, d.run_ts, row_number() OVER (ORDER BY d.run_ts, d.delivery_id) AS load_seq
    FROM deliveries d
    JOIN (SELECT delivery_id FROM contract_status GROUP BY delivery_id
          HAVING count(*) = count(*) FILTER (WHERE status = 'ok')) USING (delivery_id)
),
run_pairs AS (
    SELECT p.delivery_id AS prev_id, d.delivery_id AS delivery_id, d.load_seq
    FROM loaded p JOIN loaded d ON d.load_seq = p.load_seq + 1
),
last_loaded AS (
    SELECT * FROM loaded WHERE load_seq = (SELECT max(load_seq) FROM loaded)
),
landed AS (
    SELECT s.*, s.region AS _source_region, s.file_name AS _source_file, s.folder AS _source_folder,
           d.run_ts AS _ingested_at
    FROM scan s JOIN contract_status c USING (file_id) JOIN deliveries d ON d.delivery_id = s.delivery_id
    WHERE c.status = 'ok'
),
landed_parsed AS (
    SELECT * REPLACE (CAST(updated_at AS TIMESTAMP) AS updated_at) FROM landed
),
raw_input AS (
    SELECT * FROM landed_parsed WHERE delivery_id IN (SELECT delivery_id FROM loaded)
),
raw AS (
    SELECT delivery_id, employee_id, email, hire_date, updated_at, is_active, department, salary,
           cost_center, remarks, _source_region, _source_file, _ingested_at
    FROM raw_input
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id, employee_id
        ORDER BY updated_at DESC NULLS FIRST, _source_file DESC NULLS LAST, _source_folder DESC NULLS LAST,
                 email DESC NULLS LAST, hire_date DESC NULLS LAST, is_active DESC NULLS LAST,
                 department DESC NULLS LAST, salary DESC NULLS LAST, cost_center DESC NULLS LAST,
                 remarks DESC NULLS LAST, file_id DESC, line_no DESC) = 1
),
stg AS (
    SELECT delivery_id,
        md5(coalesce(employee_id, '_dbt_null_') || '-' || coalesce(email, '_dbt_null_')) AS employee_sk,
        employee_id,
        lower(trim(email)) AS email,
        CAST(hire_date AS DATE) AS hire_date,
        updated_at,
        CASE lower(is_active) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
        CASE WHEN coalesce(lower(trim(department)), '') = '' THEN 'unknown' ELSE lower(trim(department)) END AS department,
        CAST(salary AS DECIMAL(28, 6)) AS salary
    FROM raw
),
targets AS (
    SELECT lower(trim(department)) AS dept_key, target_avg_salary, target_headcount FROM department_targets
),
enriched AS (
    SELECT s.*, t.target_avg_salary, t.target_headcount,
        CASE WHEN t.target_avg_salary IS NULL THEN 'no_target'
             WHEN s.salary >= t.target_avg_salary THEN 'above_target'
             ELSE 'below_target' END AS salary_vs_target
    FROM stg s LEFT JOIN targets t ON s.department = t.dept_key
),
fact AS (
    SELECT e.delivery_id, employee_sk, employee_id, email, hire_date, updated_at, department, salary,
        salary_vs_target, target_avg_salary, target_headcount,
        CAST(year(CAST(timezone('UTC', d.run_ts) AS DATE)) - year(hire_date) AS BIGINT) AS years_of_service,
        d.run_ts AS loaded_at
    FROM enriched e JOIN deliveries d USING (delivery_id)
    WHERE is_active = true AND salary >= 0
),
dim AS (
    SELECT x.delivery_id, md5(x.department) AS department_sk, x.department, t.target_avg_salary,
           t.target_headcount, d.run_ts AS loaded_at
    FROM (SELECT DISTINCT delivery_id, department FROM stg) x
    LEFT JOIN targets t ON x.department = t.dept_key
    JOIN deliveries d ON d.delivery_id = x.delivery_id
),
headcount AS (
    SELECT delivery_id, CAST(date_trunc('month', hire_date) AS DATE) AS hired_month, department,
           CAST(count(DISTINCT employee_id) AS BIGINT) AS headcount, max(loaded_at) AS loaded_at
    FROM fact GROUP BY delivery_id, CAST(date_trunc('month', hire_date) AS DATE), department
),
-- The incremental fact: run 1 stores its fact; run k upserts its rows newer than the state's mark.
fact_seq AS (
    SELECT f.*, l.load_seq FROM fact f JOIN loaded l USING (delivery_id)
),
run_max AS (
    SELECT load_seq, max(updated_at) AS run_max FROM fact_seq GROUP BY load_seq
),
marks AS (
    SELECT l.load_seq,
           coalesce((SELECT max(r.run_max) FROM run_max r WHERE r.load_seq < l.load_seq),
                    TIMESTAMP '1900-01-01 00:00:00') AS mark
    FROM loaded l
),
deltas AS (
    SELECT f.* FROM fact_seq f JOIN marks m USING (load_seq)
    WHERE f.load_seq = 1 OR f.updated_at > m.mark
),
delta_runs AS (
    SELECT d.*, (SELECT min(d2.load_seq) FROM deltas d2
                 WHERE d2.employee_id = d.employee_id AND d2.load_seq > d.load_seq) AS until_seq
    FROM deltas d
),
fact_final AS (
    SELECT employee_sk, employee_id, email, hire_date, updated_at, department, salary, salary_vs_target,
           target_avg_salary, target_headcount, years_of_service, loaded_at
    FROM delta_runs WHERE until_seq IS NULL
),
fact_states AS (
    SELECT k.delivery_id, r.employee_sk, r.employee_id, r.email, r.hire_date, r.updated_at, r.department,
           r.salary, r.salary_vs_target, r.target_avg_salary, r.target_headcount, r.years_of_service, r.loaded_at
    FROM delta_runs r JOIN loaded k ON k.load_seq >= r.load_seq AND (r.until_seq IS NULL OR k.load_seq < r.until_seq)
),
state_headcount AS (
    SELECT s.delivery_id, CAST(date_trunc('month', hire_date) AS DATE) AS hired_month, department,
           CAST(count(DISTINCT employee_id) AS BIGINT) AS headcount, d.run_ts AS loaded_at
    FROM fact_states s JOIN deliveries d USING (delivery_id)
    GROUP BY s.delivery_id, CAST(date_trunc('month', hire_date) AS DATE), department, d.run_ts
),
-- Type-2 history replayed over the loaded deliveries (islands of consecutive presence per key).
hist_rows AS (
    SELECT s.employee_id, s.email, s.department, s.salary, s.is_active, s.updated_at, l.load_seq,
           l.load_seq - row_number() OVER (PARTITION BY s.employee_id ORDER BY l.load_seq) AS island
    FROM stg s JOIN loaded l USING (delivery_id)
),
hist_flags AS (
    SELECT *,
        row_number() OVER (PARTITION BY employee_id, island ORDER BY load_seq) AS pos,
        first_value(updated_at) OVER (PARTITION BY employee_id, island ORDER BY load_seq) AS first_ts,
        max(updated_at) OVER (PARTITION BY employee_id, island ORDER BY load_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
        max(load_seq) OVER (PARTITION BY employee_id, island) AS island_end
    FROM hist_rows
),
hist_opens AS (
    SELECT *,
        lead(updated_at) OVER (PARTITION BY employee_id, island ORDER BY load_seq) AS next_ts,
        lead(load_seq) OVER (PARTITION BY employee_id, island ORDER BY load_seq) AS next_seq
    FROM hist_flags
    WHERE pos = 1 OR (first_ts IS NOT NULL AND updated_at IS NOT NULL AND updated_at > prev_max)
),
history_versions AS (
    SELECT h.employee_id, h.email, h.department, h.salary, h.is_active, h.updated_at,
        md5(h.employee_id || '|' || coalesce(strftime(h.updated_at, '%Y-%m-%d %H:%M:%S'), '')) AS scd_id,
        h.updated_at AS valid_from,
        coalesce(h.next_ts, CASE WHEN h.next_seq IS NULL THEN timezone('UTC', del.run_ts) END) AS valid_to,
        h.load_seq AS opened_seq,
        coalesce(h.next_seq, del.load_seq) AS closed_seq,
        CASE WHEN h.next_seq IS NOT NULL THEN 'update' WHEN del.load_seq IS NOT NULL THEN 'delete' END AS closed_by,
        del.delivery_id AS deleted_in
    FROM hist_opens h
    LEFT JOIN loaded del ON h.next_seq IS NULL AND del.load_seq = h.island_end + 1
),
history AS (
    SELECT employee_id, email, department, salary, is_active, updated_at, scd_id, valid_from, valid_to
    FROM history_versions
)
