-- uses: day_totals
SELECT date, client_id, client_name, zone_id, zone_name, gender, '' AS age, count, 0::BIGINT AS avg_dwell_us
FROM day_totals
WHERE NOT on_time_only
