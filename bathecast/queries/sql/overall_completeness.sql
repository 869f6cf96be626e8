-- Each station's share of filled cells and its grade.
-- uses: weather_column_profile
SELECT
    *,
    100.0::DOUBLE * (cells - null_cells) / cells AS completeness,
    CASE WHEN completeness >= 90 THEN 'excellent' WHEN completeness >= 75 THEN 'good' ELSE 'poor' END AS grade
FROM (
    SELECT station_id, sum(total)::BIGINT AS cells, sum(missing)::BIGINT AS null_cells
    FROM weather_column_profile
    GROUP BY ALL
)
