-- The crossings that pairing uses, with their time in microseconds and their local date.
SELECT *, epoch_us(activity_date) AS us, (make_timestamp(us) + INTERVAL 7 HOUR)::DATE AS date
FROM crossings
WHERE client_id IS NOT NULL AND zone_id IS NOT NULL AND device_id IS NOT NULL AND activity_date IS NOT NULL
    AND gender IN ('female', 'male') AND activity IN ('in', 'out')
