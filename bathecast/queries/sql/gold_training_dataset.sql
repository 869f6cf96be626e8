-- Every label with the features of the day before.
-- uses: gold_daily_labels, gold_daily_features, weather_feature_values
WITH shifted AS (
    SELECT * REPLACE (date + 1 AS date)
    FROM (FROM gold_daily_features QUALIFY date < max(date) OVER (PARTITION BY site_id))
), unknown AS (
    SELECT list({'name': name, 'value': NULL::DOUBLE} ORDER BY name)
    FROM (SELECT DISTINCT name FROM weather_feature_values)
)
SELECT * REPLACE (coalesce(weather_features, (FROM unknown)) AS weather_features)
FROM gold_daily_labels LEFT JOIN shifted USING (site_id, date)
