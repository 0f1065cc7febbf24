SELECT delivery_id, hired_month, department, headcount AS approx_headcount FROM headcount
