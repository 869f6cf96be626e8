-- The raw lines that name a station and an hour.
SELECT * FROM (SELECT TRIMMED(stations_id) AS station_id, HOUR_STAMP(mess_datum) AS ts, * FROM weather_readings)
WHERE station_id <> '' AND ts IS NOT NULL
