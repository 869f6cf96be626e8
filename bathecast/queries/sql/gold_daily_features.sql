-- Each site's daily features.
-- uses: weather_feature_values, domain_features
SELECT site_id, date, weather_features, domain_features.* EXCLUDE (site_id, date)
FROM bathing_sites
JOIN (
    SELECT station_id, date, list({'name': name, 'value': value} ORDER BY name) AS weather_features
    FROM weather_feature_values
    GROUP BY ALL
) USING (station_id)
JOIN domain_features USING (site_id, date)
