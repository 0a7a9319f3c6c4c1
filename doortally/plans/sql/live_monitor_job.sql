-- uses: stream_ingest_line_counts
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(recording_time)) + INTERVAL 7 HOUR) AS bucket
    FROM stream_ingest_line_counts
    WHERE recording_time IS NOT NULL
), winners AS (
    SELECT 'state' AS report, date, client_id, zone_id, NULL AS hour, [female_in, male_in] AS counts
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY date, client_id, zone_id, device_id
        ORDER BY visitor_in DESC, recording_time DESC, created_at DESC, male_in DESC, female_in DESC
    ) = 1
    UNION ALL
    SELECT 'peak', date, client_id, zone_id,
        strftime(bucket, '%H:%M - ') || strftime(bucket + INTERVAL 5 MINUTE, '%H:%M'), [female_peak, male_peak]
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY bucket, client_id, zone_id, device_id
        ORDER BY visitor_peak DESC, created_at DESC, recording_time DESC, male_peak DESC, female_peak DESC
    ) = 1
)
SELECT report, date, client_id, c.name AS client_name, zone_id, zone_name, hour,
    if(n >= 0, label, NULL) AS gender, if(n >= 0, n, 0) AS count
FROM (SELECT *, unnest(['female', 'male']) AS label, unnest(counts) AS n FROM winners)
LEFT JOIN master_client c ON c.id = client_id
LEFT JOIN master_zone z ON z.id = zone_id
