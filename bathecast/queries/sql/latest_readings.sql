-- The last delivery of each station, category and hour.
-- uses: stamped_readings
SELECT * FROM stamped_readings
QUALIFY row_number() OVER (PARTITION BY station_id, category, ts ORDER BY ingest_seq DESC) = 1
