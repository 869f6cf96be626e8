-- Each station's mean completeness by topic.
-- uses: weather_column_profile
SELECT station_id, coalesce(topic, 'Other') AS topic, count(*)::INTEGER AS n_columns,
    avg(completeness) AS mean_completeness
FROM weather_column_profile
LEFT JOIN (VALUES
    ('Temperature', 'temp|tt_|td_|tf_'),
    ('Humidity', 'rf_|absf|vp_|td_'),
    ('Pressure', 'press|p0|p_std'),
    ('Solar/Sun', 'solar|sun|lberg|sd_so'),
    ('Soil', 'soil|v_te')
) AS topics(topic, keywords) ON regexp_matches(column_name, keywords)
GROUP BY ALL
