-- Mean, extremes and four snapshots per site, day and series.
-- uses: sampled_site_hours
WITH cells AS (
    SELECT site_id, ts, file_id, line_no, series, value
    FROM sampled_site_hours
    UNPIVOT (value FOR series IN (COLUMNS(* EXCLUDE (site_id, ts, mess_datum_woz, river, file_id, line_no))))
    UNION ALL
    SELECT site_id, ts, file_id, line_no, unnest(river).code, unnest(river).value FROM sampled_site_hours
)
SELECT
    site_id,
    ts::DATE AS date,
    series,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value,
    arg_min(value, (coalesce(file_id, 0), coalesce(line_no, 0))) FILTER (hour(ts) = 0) AS at_00,
    arg_min(value, (coalesce(file_id, 0), coalesce(line_no, 0))) FILTER (hour(ts) = 6) AS at_06,
    arg_min(value, (coalesce(file_id, 0), coalesce(line_no, 0))) FILTER (hour(ts) = 12) AS at_12,
    arg_min(value, (coalesce(file_id, 0), coalesce(line_no, 0))) FILTER (hour(ts) = 18) AS at_18
FROM cells
GROUP BY ALL
