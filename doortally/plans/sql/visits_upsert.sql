-- uses: resolved_units
SELECT track.*, date, make_timestamptz(min(part) OVER visit) AS created_at, make_timestamptz(part) AS updated_at,
    arg_min(time_in, part) OVER visit AS time_in, time_out, duration_us, gender, '' AS age, confidence
FROM resolved_units
WHERE scope = 'arrival slice' AND date IS NOT NULL
WINDOW visit AS (PARTITION BY track, date)
QUALIFY part = max(part) OVER visit
