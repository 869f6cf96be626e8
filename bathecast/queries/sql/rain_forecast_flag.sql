-- Whether any rain is forecast, per site and day.
-- uses: forecast_refresh
SELECT site_id, weather_time_local::DATE AS date, count(*) AS hours, bool_or(coalesce(rain, 0) > 0) AS rain_forecast
FROM forecast_refresh
GROUP BY ALL
