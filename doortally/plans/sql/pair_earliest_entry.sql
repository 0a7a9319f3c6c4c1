-- uses: stays_by_policy
SELECT * EXCLUDE (policy, id_in, id_out) REPLACE (
    row_number() OVER (PARTITION BY date, client_id, zone_id, device_id, gender ORDER BY time_in) AS pair_no
)
FROM stays_by_policy
WHERE policy = 'earliest' AND time_out IS NOT NULL
