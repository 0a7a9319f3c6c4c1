-- uses: resolved_units
SELECT track.*, date, make_timestamptz(part) AS created_at, make_timestamptz(part) AS updated_at,
    time_in, time_out, duration_us, hour, gender, '' AS age, confidence
FROM resolved_units
WHERE scope = 'arrival slice' AND date IS NOT NULL
QUALIFY part = min(part) OVER (PARTITION BY track, date)
