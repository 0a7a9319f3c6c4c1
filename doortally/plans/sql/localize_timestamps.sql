-- uses: detection_times
SELECT id, recording_time, seen_at, make_timestamptz(recorded_us) AS recorded_at,
    make_timestamp(recorded_us) + INTERVAL 7 HOUR AS local_time, local_time::DATE AS date,
    strftime(local_time, '%Y-%m-%d %H:%M:%S.%f+07:00') AS local_text,
    strftime(time_bucket(INTERVAL 5 MINUTE, local_time), '%H:%M - ')
        || strftime(time_bucket(INTERVAL 5 MINUTE, local_time) + INTERVAL 5 MINUTE, '%H:%M') AS bucket,
    strftime(local_time, '%H:00 - ') || strftime(local_time + INTERVAL 1 HOUR, '%H:00') AS hour
FROM detection_times
