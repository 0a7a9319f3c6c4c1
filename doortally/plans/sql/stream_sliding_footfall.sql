-- uses: zone_crossings
SELECT client_id, zone_id, make_timestamptz(epoch_us(start)) AS window_start,
    make_timestamptz(epoch_us(start + INTERVAL 15 MINUTE)) AS window_end,
    count(*) FILTER (activity = 'in') AS entries, count(*) FILTER (activity = 'out') AS exits
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(us)) - to_minutes(unnest([0, 5, 10])) AS start
    FROM zone_crossings
    WHERE epoch_us(created_at) - us <= 86400000000
)
GROUP BY ALL
