-- How many readings repeat an hour.
-- uses: stamped_readings
SELECT
    station_id,
    category,
    count(*) AS total_rows,
    count(DISTINCT ts) AS distinct_hours,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    count(*) - count(DISTINCT ts) AS removed_rows
FROM (
    SELECT station_id, category, ts, count(*) OVER (PARTITION BY station_id, category, ts) AS copies
    FROM stamped_readings
)
GROUP BY ALL
