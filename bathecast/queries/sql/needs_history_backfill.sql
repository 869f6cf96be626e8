-- Whether a station's readings of a category start too late.
-- uses: stamped_readings, category_measures
SELECT station_id, category, min(ts) AS first_ts, coalesce(min(ts) > TIMESTAMP '2023-02-01', true) AS needs_backfill
FROM (
    SELECT DISTINCT station_id, unnest((SELECT list(DISTINCT category) FROM category_measures)) AS category
    FROM bathing_sites
    WHERE station_id IS NOT NULL
)
LEFT JOIN stamped_readings USING (station_id, category)
GROUP BY ALL
