-- The grid hours for which a station delivered anything.
-- uses: stamped_readings
SELECT DISTINCT station_id, ts FROM stamped_readings
WHERE ts BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2025-08-17 23:00:00'
