SELECT * FROM check_runs ORDER BY generated_at DESC LIMIT 20
