-- One row per station, calendar day and statistic, null or not.
-- uses: silver_weather
WITH cells AS (
    SELECT station_id, ts::DATE AS date, measure, value
    FROM silver_weather
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (station_id, ts, mess_datum_woz))))
), measured AS (
    SELECT station_id, date, measure || '_mean' AS name, avg(value) AS value FROM cells GROUP BY ALL
    UNION ALL SELECT station_id, date, measure || '_min', min(value) FROM cells GROUP BY ALL
    UNION ALL SELECT station_id, date, measure || '_max', max(value) FROM cells GROUP BY ALL
    UNION ALL
    SELECT station_id, date, measure || '_sum', sum(value)
    FROM cells
    WHERE measure IN ('r1', 'sd_so', 'sd_lberg')
    GROUP BY ALL
    UNION ALL
    SELECT station_id, date, 'weather_missing_frac', 1 - count(value) / (count(*) / 26 * 27) FROM cells GROUP BY ALL
), calendar AS (
    SELECT station_id, name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM measured
    GROUP BY station_id, name
)
SELECT * FROM calendar LEFT JOIN measured USING (station_id, name, date)
