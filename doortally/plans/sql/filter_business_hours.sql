SELECT * EXCLUDE (arrival), arrival::DATE AS date
FROM (SELECT *, make_timestamp(epoch_us(created_at)) + INTERVAL 7 HOUR AS arrival FROM crossings)
WHERE arrival::TIME >= TIME '06:00:00'
