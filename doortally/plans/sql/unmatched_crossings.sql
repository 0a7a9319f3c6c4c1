-- uses: stays_by_policy
SELECT date, client_id, zone_id, device_id, gender, id, activity_date, 'orphan_exit' AS kind
FROM usable_crossings
WHERE activity = 'out'
EXCEPT ALL
SELECT date, client_id, zone_id, device_id, gender, id_out, time_out, 'orphan_exit'
FROM stays_by_policy
WHERE policy = 'fifo'
UNION ALL
SELECT date, client_id, zone_id, device_id, gender, id_in, time_in, 'open_entry'
FROM stays_by_policy
WHERE policy = 'fifo' AND time_out IS NULL
