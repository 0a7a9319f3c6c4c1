SELECT *
FROM crossings
WHERE client_id IS NOT NULL AND activity_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, activity_date ORDER BY id) = 1
