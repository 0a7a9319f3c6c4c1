-- uses: export_lines
SELECT line_no, id AS id_dynamo, created_at, recording_time, client_id, zone_id, device_id,
    counters[1] AS visitor_peak, counters[2] AS female_peak, counters[3] AS male_peak,
    counters[4] AS visitor_in, counters[5] AS female_in, counters[6] AS male_in,
    counters[7] AS visitor_out, counters[8] AS female_out, counters[9] AS male_out
FROM export_lines
WHERE feed = 'line_counts' AND outcome = 'loaded'
