-- uses: vote_standings
SELECT track.*, label AS emotion, rule FROM vote_standings WHERE scope = 'near track' AND attribute = 'emotion' AND wins
