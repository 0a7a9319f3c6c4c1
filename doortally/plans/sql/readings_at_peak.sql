-- uses: far_readings
SELECT DISTINCT date, client_id, zone_id, device_id, recording_time, created_at, visitor_peak, female_peak, male_peak
FROM far_readings
QUALIFY visitor_peak = max(visitor_peak) OVER (PARTITION BY date, client_id, zone_id, device_id)
