-- uses: pair_fifo
SELECT row_number() OVER (ORDER BY time_in, client_id, zone_id, device_id, gender, time_out) AS position,
    client_id, zone_id, device_id, gender,
    strftime(make_timestamp(epoch_us(time_in)) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%f+07:00') AS activity_date_in,
    strftime(make_timestamp(epoch_us(time_out)) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%f+07:00') AS activity_date_out
FROM pair_fifo
