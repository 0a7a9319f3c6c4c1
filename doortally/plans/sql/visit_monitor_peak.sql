-- uses: visits_insert_new
SELECT date, client_id, c.name AS client_name, zone_id, zone_name, hour, gender, age, count(*) AS count
FROM visits_insert_new
LEFT JOIN master_client c ON c.id = client_id
LEFT JOIN master_zone z ON z.id = zone_id
GROUP BY ALL
