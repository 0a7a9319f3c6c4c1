-- uses: zone_days
SELECT d.*, max(e.visitors) FILTER (d.date - e.date = 7) AS week_before,
    (d.visitors - week_before) / nullif(week_before, 0) AS change,
    avg(e.visitors) FILTER (d.date - e.date < 7) AS mean_7d,
    (count(*) FILTER (d.date - e.date < 7))::INT AS days_in_mean
FROM zone_days d
JOIN zone_days e ON d.client_id = e.client_id AND d.zone_id = e.zone_id AND d.date - e.date BETWEEN 0 AND 7
GROUP BY d.date, d.client_id, d.zone_id, d.visitors
