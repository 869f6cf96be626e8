-- Each site's latest prediction and the day after.
-- uses: normalize_predictions, rain_forecast_flag, latest_model_version, winter_break_status
SELECT
    site_id, target, prediction_date, prediction,
    prediction_date = date AS is_current_day,
    day_after_date,
    rain_forecast AS rain_day_after,
    CASE WHEN rain_forecast THEN false WHEN NOT rain_forecast THEN prediction END AS prediction_day_after,
    model_version, break_active, break_start, break_end
FROM (
    SELECT *, prediction_date + 1 AS day_after_date FROM normalize_predictions
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY prediction_date DESC, row_seq DESC) = 1
)
JOIN (SELECT * FROM winter_break_status WHERE is_today) USING (site_id)
LEFT JOIN (SELECT site_id, date AS day_after_date, rain_forecast FROM rain_forecast_flag) USING (site_id,
    day_after_date)
LEFT JOIN latest_model_version USING (site_id)
