-- uses: export_lines
SELECT line_no, local_arrival::DATE AS date, id, created_at, activity_date, client_id, zone_id, device_id, activity,
    gender
FROM export_lines
WHERE feed = 'crossings' AND outcome = 'loaded'
