-- The forecast table.
-- uses: latest_forecasts
SELECT * EXCLUDE (payload_id, position, request_kind) FROM latest_forecasts WHERE request_kind = 'next_day'
