SELECT * FROM history
WHERE valid_from <= TIMESTAMP '2025-12-01 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-12-01 00:00:00' < valid_to)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY valid_from DESC, valid_to DESC NULLS FIRST) = 1
