-- uses: visits_upsert
SELECT date, client_id, c.name AS client_name, zone_id, zone_name,
    strftime(loaded, '%H:00 - ') || strftime(loaded + INTERVAL 1 HOUR, '%H:00') AS hour, gender, age, count(*) AS count
FROM (SELECT *, make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR AS loaded FROM visits_upsert)
LEFT JOIN master_client c ON c.id = client_id
LEFT JOIN master_zone z ON z.id = zone_id
GROUP BY ALL
