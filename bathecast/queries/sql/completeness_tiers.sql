-- Each station's columns in four tiers of completeness.
-- uses: weather_column_profile
WITH tiered AS (
    SELECT station_id, column_name, CASE
        WHEN completeness >= 95 THEN 'excellent'
        WHEN completeness >= 80 THEN 'good'
        WHEN completeness >= 50 THEN 'moderate'
        ELSE 'poor'
    END AS tier
    FROM weather_column_profile
)
SELECT
    station_id,
    tier,
    count(column_name)::INTEGER AS n_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (column_name IS NOT NULL), []) AS column_names
FROM (SELECT DISTINCT station_id, unnest(['excellent', 'good', 'moderate', 'poor']) AS tier FROM tiered)
LEFT JOIN tiered USING (station_id, tier)
GROUP BY ALL
