-- uses: vote_standings
SELECT track.*, label AS emotion, sightings AS votes,
    (dense_rank() OVER (PARTITION BY track ORDER BY sightings DESC))::INT AS vote_rank, leaders = 1 AS clear_winner
FROM vote_standings
WHERE scope = 'near track' AND attribute = 'emotion' AND label IS NOT NULL AND sightings >= 2
