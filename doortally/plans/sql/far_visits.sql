-- uses: resolved_units
SELECT track.*, date, time_in, time_out, duration_us, hour, gender, '' AS age, confidence
FROM resolved_units
WHERE scope = 'far track'
