-- uses: monitor_state
SELECT date, count(client_id) AS row_count, count(client_id) > 0 AS passed
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM monitor_state)
LEFT JOIN monitor_state USING (date)
GROUP BY date
