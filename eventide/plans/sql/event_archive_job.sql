-- Every event with a date once, by event day.
SELECT DISTINCT CAST(epoch_ms("time") AS DATE) AS day, *
FROM app_events WHERE "time" BETWEEN 0 AND 253402300799999
