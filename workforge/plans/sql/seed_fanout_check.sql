SELECT lower(trim(department)) AS department, list_sort(list(department)) AS raw_names,
       CAST(count(*) AS BIGINT) AS rows
FROM department_targets WHERE department IS NOT NULL
GROUP BY lower(trim(department)) HAVING count(*) > 1
