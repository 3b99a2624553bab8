-- Events of an account reached from its event just before at more than 1000 km/h.
WITH places AS (
    SELECT ip, TRY_CAST(split_part(location, ',', 1) AS DOUBLE) AS lon, TRY_CAST(split_part(location, ',', 2) AS DOUBLE) AS lat
    FROM ip_locations WHERE status = '1' AND location IS NOT NULL
), e AS (
    SELECT DISTINCT uid, seq, "time", lon, lat FROM app_events JOIN places USING (ip)
    WHERE uid IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
), p AS (
    SELECT *, lag(seq) OVER w AS prev_seq, "time" - lag("time") OVER w AS elapsed_ms, lag(lon) OVER w AS lon0, lag(lat) OVER w AS lat0
    FROM e WINDOW w AS (PARTITION BY uid ORDER BY "time", seq)
), d AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
        + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS distance_km
    FROM p WHERE prev_seq IS NOT NULL
)
SELECT uid, seq, "time", prev_seq, distance_km, elapsed_ms FROM d WHERE distance_km * 3600000 > 1000 * elapsed_ms
