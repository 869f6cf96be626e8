-- The listed archives to download.
-- uses: extract_archive_links, needs_history_backfill
WITH links AS (
    SELECT *, try_cast(regexp_extract(file_name, '_([0-9]{5})_', 1) AS INTEGER)::VARCHAR AS station_id
    FROM (
        SELECT DISTINCT category, folder, unnest(files) AS file_name
        FROM extract_archive_links JOIN archive_listings USING (listing_id)
    )
)
SELECT category, folder, file_name, station_id
FROM links
LEFT JOIN needs_history_backfill USING (station_id, category)
WHERE station_id IN (SELECT station_id FROM bathing_sites) AND CASE folder
    WHEN 'recent' THEN true
    WHEN 'root' THEN ends_with(file_name, '_row.zip')
        AND category NOT IN (SELECT category FROM links WHERE folder = 'recent')
    WHEN 'historical' THEN needs_backfill
END
