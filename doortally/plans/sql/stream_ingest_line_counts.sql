-- uses: ingest_line_counts
SELECT line_no, (make_timestamp(epoch_us(recording_time)) + INTERVAL 7 HOUR)::DATE AS date, * EXCLUDE (line_no)
FROM ingest_line_counts
