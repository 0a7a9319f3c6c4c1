-- uses: vote_standings
SELECT track.*, label AS gender, rule FROM vote_standings WHERE scope = 'near track' AND attribute = 'gender' AND wins
