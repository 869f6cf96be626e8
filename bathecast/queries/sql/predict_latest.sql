-- The prediction table after predicting from each site's latest day and correcting for rain.
-- uses: scored_predictions, normalize_predictions, rounded_site_rain
WITH fresh AS (
    SELECT * FROM scored_predictions QUALIFY feature_date = max(feature_date) OVER (PARTITION BY site_id)
), merged AS (
    SELECT *, true AS is_new FROM fresh
    UNION ALL
    SELECT * EXCLUDE (row_seq), false
    FROM normalize_predictions ANTI JOIN fresh USING (site_id, target, prediction_date)
)
SELECT
    site_id, target, prediction_date, feature_date,
    prediction AND NOT flipped AS prediction,
    model_name,
    rain_override OR flipped AS rain_override,
    rain_mm_day,
    is_new
FROM (
    SELECT *, prediction AND coalesce(rain_mm_day > 2, false) AS flipped
    FROM merged LEFT JOIN rounded_site_rain USING (site_id, prediction_date)
)
