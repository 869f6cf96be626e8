-- The ZIP archives that each directory page links to.
SELECT
    listing_id,
    files,
    len(files)::INTEGER AS n_files,
    len([name FOR name IN files IF contains(lower(name), '_akt')])::INTEGER AS n_recent,
    len([name FOR name IN files IF contains(lower(name), 'hist')])::INTEGER AS n_historical
FROM (
    SELECT listing_id, list_sort(list_distinct([string_split(link, '/')[-1] FOR link IN links])) AS files
    FROM (
        SELECT *, regexp_extract_all(coalesce(html, ''), '(?i)href=["'']([^"'']+\.zip)["'']', 1) AS links
        FROM archive_listings
    )
)
