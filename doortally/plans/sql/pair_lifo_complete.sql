-- uses: pair_lifo
SELECT * REPLACE (
    row_number() OVER (PARTITION BY date, client_id, zone_id, device_id, gender ORDER BY time_in, time_out) AS pair_no
)
FROM pair_lifo
WHERE time_out IS NOT NULL
