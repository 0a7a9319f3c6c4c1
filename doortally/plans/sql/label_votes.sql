-- uses: vote_standings
SELECT track.*, attribute, label, sightings AS votes
FROM vote_standings
WHERE scope = 'near track' AND label IS NOT NULL
