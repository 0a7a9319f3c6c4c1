-- uses: usable_crossings
SELECT date, client_id, zone_id, device_id, gender, activity_date AS time,
    count(*) FILTER (activity = 'in') AS entries, count(*) FILTER (activity = 'out') AS exits
FROM usable_crossings
GROUP BY ALL
