-- The stored predictions, corrected for rain.
-- uses: normalize_predictions, rounded_site_rain
SELECT
    site_id, target, prediction_date, feature_date,
    prediction AND NOT flipped AS prediction,
    model_name,
    rain_override OR flipped AS rain_override,
    rain_mm_day,
    flipped
FROM (
    SELECT *, prediction AND coalesce(rain_mm_day > 2, false) AS flipped
    FROM normalize_predictions LEFT JOIN rounded_site_rain USING (site_id, prediction_date)
)
