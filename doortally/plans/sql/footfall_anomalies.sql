-- uses: zone_days
SELECT d.*, usual, deviation, if(days >= 7, (visitors - usual) / nullif(deviation, 0), NULL) AS score,
    coalesce(abs(score) > 5, false) AS unusual
FROM zone_days d JOIN (
    SELECT client_id, zone_id, count(*) AS days, median(visitors::DOUBLE) AS usual, mad(visitors::DOUBLE) AS deviation
    FROM zone_days
    GROUP BY ALL
) USING (client_id, zone_id)
