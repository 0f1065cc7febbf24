SELECT * FROM headcount
