-- The daily statistics with gaps of one or two days filled.
-- uses: daily_statistics
SELECT station_id, name, date, coalesce(value, CASE WHEN next_day - last_day <= 3 THEN (earlier + later) / 2 END)
    AS value
FROM (
    SELECT
        *,
        last_value(value IGNORE NULLS) OVER up AS earlier,
        last_value(value IGNORE NULLS) OVER down AS later,
        max(date) FILTER (value IS NOT NULL) OVER up AS last_day,
        min(date) FILTER (value IS NOT NULL) OVER down AS next_day
    FROM daily_statistics
    WINDOW up AS (PARTITION BY station_id, name ORDER BY date), down
        AS (PARTITION BY station_id, name ORDER BY date DESC)
)
