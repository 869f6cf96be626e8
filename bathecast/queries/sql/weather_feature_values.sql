-- One row per station, calendar day and weather feature, null or not.
-- uses: filled_statistics
WITH rolled AS (
    SELECT
        station_id,
        name,
        date,
        CASE WHEN ends_with(name, '_sum') THEN sum(value) OVER three ELSE avg(value) OVER three END AS _3d,
        CASE WHEN ends_with(name, '_sum') THEN sum(value) OVER seven ELSE avg(value) OVER seven END AS _7d,
        lag(value, 1) OVER days AS _lag1,
        lag(value, 7) OVER days AS _lag7
    FROM filled_statistics
    WHERE name IN ('tt_tu_mean', 'rf_tu_mean', 'p_mean', 'p0_mean', 'r1_sum', 'sd_so_sum', 'weather_missing_frac')
    WINDOW
        days AS (PARTITION BY station_id, name ORDER BY date),
        three AS (PARTITION BY station_id, name ORDER BY date ROWS 2 PRECEDING),
        seven AS (PARTITION BY station_id, name ORDER BY date ROWS 6 PRECEDING)
)
SELECT station_id, name, date, value FROM filled_statistics
UNION ALL
SELECT station_id, name || suffix, date, value
FROM rolled
UNPIVOT INCLUDE NULLS (value FOR suffix IN (_3d, _7d, _lag1, _lag7))
