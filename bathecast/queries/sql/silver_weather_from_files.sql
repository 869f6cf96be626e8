-- Hourly values from the station files, each column from one file.
-- uses: scan_station_csv
SELECT station_id, ts, column_name, value, file_id
FROM (
    SELECT * FROM scan_station_csv JOIN (SELECT file_id, file_name FROM station_files) USING (file_id)
    QUALIFY rank() OVER (PARTITION BY station_id, column_name ORDER BY file_name, file_id) = 1
        AND row_number() OVER (PARTITION BY file_id, column_name, ts ORDER BY line_no DESC) = 1
)
WHERE value IS NOT NULL AND ts >= TIMESTAMP '2023-01-01' AND ts = date_trunc('hour', ts)
