-- uses: visitor_groups
SELECT party_start::DATE AS date, client_id, zone_id, count(DISTINCT (device_id, session_id, party_id)) AS parties,
    count(*) AS people, count(*) FILTER (party_size = 1) AS alone, people / parties AS mean_size,
    max(party_size) AS largest
FROM visitor_groups
GROUP BY 1, 2, 3
