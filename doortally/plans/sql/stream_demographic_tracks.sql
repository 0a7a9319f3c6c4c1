-- uses: resolved_units
SELECT track.*, time_in, time_out, duration_us, sightings, gender, age, emotion, confidence
FROM resolved_units
WHERE scope = 'appearance'
