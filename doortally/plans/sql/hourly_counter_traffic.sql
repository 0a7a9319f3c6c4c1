-- uses: far_readings
WITH series AS (
    SELECT date, client_id, zone_id, device_id, direction, wall, max(value) AS value
    FROM (SELECT *, unnest(['in', 'out']) AS direction, unnest([visitor_in, visitor_out]) AS value FROM far_readings)
    WHERE value >= 0
    GROUP BY ALL
), steps AS (
    SELECT *,
        lag(value, 1, 0) OVER (PARTITION BY date, client_id, zone_id, device_id, direction ORDER BY wall) AS previous
    FROM series
)
SELECT date, client_id, zone_id, device_id, hour(wall)::INT AS hour, direction,
    sum(if(value < previous, value, value - previous))::BIGINT AS people, count(*) FILTER (value < previous) AS restarts
FROM steps
GROUP BY ALL
