-- uses: far_readings
-- Each camera's visitors per date.
SELECT date, client_id, zone_id, device_id, max(visitor_in)::BIGINT AS visitors
FROM far_readings
WHERE visitor_in >= 0
GROUP BY ALL
