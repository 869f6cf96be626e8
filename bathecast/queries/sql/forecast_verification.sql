-- Each site's forecasts against its station's observations.
-- uses: forecast_refresh, rain_forecast_flag, silver_weather, complete_day_rain
WITH hours AS (
    SELECT site_id, count(error) AS n_hours, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM (
        SELECT site_id, temperature_2m - tt_tu AS error
        FROM bathing_sites
        LEFT JOIN (SELECT site_id, weather_time_local AS ts, temperature_2m FROM forecast_refresh) USING (site_id)
        LEFT JOIN silver_weather USING (station_id, ts)
    )
    GROUP BY ALL
), days AS (
    SELECT
        site_id,
        count(rain_mm) AS n_days,
        count(*) FILTER (rain_mm > 0 AND rain_forecast) AS hits,
        count(*) FILTER (rain_mm > 0 AND NOT rain_forecast) AS misses,
        count(*) FILTER (rain_mm = 0 AND rain_forecast) AS false_alarms
    FROM bathing_sites LEFT JOIN rain_forecast_flag USING (site_id) LEFT JOIN complete_day_rain USING (station_id, date)
    GROUP BY ALL
)
SELECT * FROM hours JOIN days USING (site_id)
