-- Each station's five most and five least complete columns.
-- uses: weather_column_profile
SELECT station_id, rank, CASE WHEN rank <= 5 THEN 'best' ELSE 'worst' END AS side, column_name, missing, completeness
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY missing, column_name)::INTEGER AS rank
    FROM weather_column_profile
)
WHERE rank <= 5 OR rank >= 30
