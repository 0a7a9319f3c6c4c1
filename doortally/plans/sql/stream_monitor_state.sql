-- uses: day_totals
SELECT date, client_id, client_name, zone_id, zone_name, device_id, recording_time AS as_of, gender, count
FROM day_totals
WHERE on_time_only
