-- uses: vote_standings
SELECT track.client_id, track.zone_id, track.device_id, attribute, count(*) AS tracks,
    count(*) FILTER (rule = 'mode') AS by_mode, count(*) FILTER (rule = 'spread') AS by_spread,
    count(*) FILTER (rule = 'any') AS by_any, count(*) FILTER (most_votes > sightings) AS overruled
FROM (
    SELECT *, max(sightings) FILTER (label IS NOT NULL) OVER (PARTITION BY track, attribute) AS most_votes
    FROM vote_standings
    WHERE scope = 'near track'
)
WHERE wins
GROUP BY ALL
