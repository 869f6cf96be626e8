-- The forecast table with the hours that the last 30 days lacked.
-- uses: forecast_refresh, latest_forecasts, local_day_bounds
SELECT *, false AS added FROM forecast_refresh
UNION ALL
SELECT latest_forecasts.* EXCLUDE (payload_id, position, request_kind), true
FROM latest_forecasts
JOIN local_day_bounds USING (site_id)
ANTI JOIN forecast_refresh USING (site_id, weather_time_local)
WHERE request_kind = 'backfill' AND weather_time_local::DATE BETWEEN window_start AND today
