-- uses: resolved_units
SELECT track.*, date, time_in, time_out, duration_us, gender, age, emotion, confidence
FROM resolved_units
WHERE scope = 'near track'
