-- The last forecast of each kind for every site and hour.
-- uses: explode_forecast_json
SELECT hours.*, timezone, hour(weather_time_local)::INTEGER AS selected_hour, source_name, created_at_utc
FROM explode_forecast_json AS hours
JOIN (SELECT DISTINCT payload_id, timezone, source_name, created_at_utc FROM forecast_payloads) USING (payload_id)
QUALIFY row_number() OVER (PARTITION BY site_id, request_kind, weather_time_local ORDER BY payload_id DESC,
    position DESC) = 1
