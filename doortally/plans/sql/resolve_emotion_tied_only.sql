-- uses: vote_standings
SELECT unnest(track), leader.label AS emotion, leader.sightings AS votes, winner.label AS default_emotion,
    leader.label IS DISTINCT FROM winner.label AS differs
FROM vote_standings leader JOIN vote_standings winner USING (scope, track, attribute)
WHERE scope = 'near track' AND attribute = 'emotion' AND leader.leaders > 1 AND leader.is_leader AND winner.wins
QUALIFY row_number() OVER (PARTITION BY track ORDER BY leader.spread NULLS LAST, leader.lot) = 1
