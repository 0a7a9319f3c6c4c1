-- uses: vote_standings
-- The span, winners, median age and top confidence of each group of frames that votes together.
WITH spans AS (
    SELECT scope, track, part, min(seen_at)::DATE AS date, min(seen_at) AS time_in, max(seen_at) AS time_out,
        epoch_us(max(seen_at)) - epoch_us(min(seen_at)) AS duration_us, count(*) AS sightings,
        round_even(median(age::DOUBLE), 0)::INT AS age, max(confidence) AS confidence
    FROM voting_units
    GROUP BY ALL
), winners AS (
    SELECT scope, track, part,
        max(label) FILTER (attribute = 'gender') AS gender, max(label) FILTER (attribute = 'emotion') AS emotion
    FROM vote_standings
    WHERE wins
    GROUP BY ALL
)
SELECT *, time_bucket(INTERVAL 5 MINUTE, time_out) AS exit_bucket,
    strftime(exit_bucket, '%H:%M - ') || strftime(exit_bucket + INTERVAL 5 MINUTE, '%H:%M') AS hour
FROM spans JOIN winners USING (scope, track, part)
