-- uses: day_totals
SELECT DISTINCT date, client_id, zone_id, device_id, visitor_in, recording_time, created_at, male_in, female_in
FROM day_totals
WHERE NOT on_time_only
