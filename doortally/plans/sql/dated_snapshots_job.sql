-- uses: far_readings, resolved_units
-- A date's last poll, at 23:55 local time, is 16 hours and 55 minutes after its midnight in UTC.
WITH readings AS (
    SELECT * FROM far_readings WHERE epoch_us(created_at) <= epoch_us(date + INTERVAL 1015 MINUTE)
), winners AS (
    SELECT 'state' AS report, date, client_id, zone_id, NULL AS hour, [female_in, male_in] AS counts, 0 AS dwell
    FROM readings
    WHERE visitor_in IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, client_id, zone_id, device_id
        ORDER BY visitor_in DESC, recording_time DESC, created_at DESC, male_in DESC, female_in DESC
    ) = 1
    UNION ALL
    SELECT 'peak', date, client_id, zone_id, bucket_label, [female_peak, male_peak], NULL
    FROM readings
    WHERE visitor_peak IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bucket, client_id, zone_id, device_id
        ORDER BY visitor_peak DESC, created_at DESC, recording_time DESC, male_peak DESC, female_peak DESC
    ) = 1
), slices AS (
    SELECT *, part = min(part) OVER visit AS is_first, part = max(part) OVER visit AS is_last
    FROM resolved_units
    WHERE scope = 'arrival slice' AND part <= epoch_us(date + INTERVAL 1015 MINUTE)
    WINDOW visit AS (PARTITION BY track, date)
), reports AS (
    SELECT report, date, client_id, zone_id, hour, if(n >= 0, label, NULL) AS gender, if(n >= 0, n, 0) AS count, dwell
    FROM (SELECT *, unnest(['female', 'male']) AS label, unnest(counts) AS n FROM winners)
    UNION ALL
    SELECT 'visit_state', date, track.client_id, track.zone_id, NULL, gender, count(*),
        ((2 * sum(duration_us) + count(*)) // (2 * count(*)))::BIGINT
    FROM slices
    WHERE is_last AND gender IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'visit_peak', date, track.client_id, track.zone_id, hour, gender, count(*), NULL
    FROM slices
    WHERE is_first
    GROUP BY ALL
)
SELECT report, date,
    row_number() OVER (PARTITION BY report, date ORDER BY client_id, zone_id, hour, gender, count) AS id,
    make_timestamptz(epoch_us(date + INTERVAL 1015 MINUTE)) AS created_at,
    client_id, c.name AS client_name, zone_id, zone_name, hour, gender, '' AS age, count, dwell AS avg_dwell_us
FROM reports
LEFT JOIN master_client c ON c.id = client_id
LEFT JOIN master_zone z ON z.id = zone_id
