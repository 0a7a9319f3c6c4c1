-- uses: far_readings
WITH readings AS (
    SELECT DISTINCT *,
        [[visitor_peak, female_peak, male_peak], [visitor_in, female_in, male_in],
            [visitor_out, female_out, male_out]] AS splits
    FROM far_readings
), faults AS (
    SELECT 'missing' AS fault, * FROM readings WHERE list_count(flatten(splits)) < 9
    UNION ALL
    SELECT 'negative', * FROM readings WHERE list_min(flatten(splits)) < 0
    UNION ALL
    SELECT 'split_exceeds_total', *
    FROM readings
    WHERE list_bool_or([s[1] >= 0 AND s[2] >= 0 AND s[3] >= 0 AND s[2]::BIGINT + s[3] > s[1] FOR s IN splits])
    UNION ALL
    SELECT 'fell', *
    FROM readings
    WHERE visitor_in >= 0
    QUALIFY visitor_in < lag(visitor_in) OVER (
        PARTITION BY date, client_id, zone_id, device_id ORDER BY recording_time, visitor_in, id
    )
)
SELECT id, fault, client_id, zone_id, device_id, recording_time FROM faults
