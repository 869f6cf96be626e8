-- The hours within a station's record for which it delivered nothing.
-- uses: observed_hours
SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
FROM observed_hours
GROUP BY station_id
EXCEPT
SELECT station_id, ts FROM observed_hours
