-- The rain of days with at least 20 measured hours.
-- uses: silver_weather
SELECT station_id, ts::DATE AS date, count(r1) AS hours, sum(r1) AS rain_mm
FROM silver_weather
GROUP BY ALL
HAVING count(r1) >= 20
