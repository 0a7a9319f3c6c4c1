-- uses: vote_standings
SELECT track.*, label AS emotion, sightings, spread,
    coalesce(spread = min(spread) OVER (PARTITION BY track), false) AS steadiest
FROM vote_standings
WHERE scope = 'near track' AND attribute = 'emotion' AND leaders > 1
