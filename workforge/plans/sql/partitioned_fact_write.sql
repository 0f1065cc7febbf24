SELECT *, CAST(date_trunc('month', hire_date) AS DATE) AS hired_month FROM fact
