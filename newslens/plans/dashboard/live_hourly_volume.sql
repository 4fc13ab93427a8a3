SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, count(*) AS count
FROM (SELECT date_trunc('hour', make_timestamp(epoch_us(msg_timestamp))) AS hour FROM topic_messages)
GROUP BY hour
ORDER BY hour
