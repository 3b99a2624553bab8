-- Events per name in 5-second tumbling windows of arrival time.
SELECT event,
       make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000 + 5000000) AS window_end,
       count(*) AS cnt
FROM app_events
GROUP BY ALL
