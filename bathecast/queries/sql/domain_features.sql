-- The warning model's inputs, from windows over single hours.
-- uses: silver_weather, river_daily_means
WITH spans AS (
    SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts FROM silver_weather GROUP BY ALL
), evenings AS (
    SELECT
        station_id,
        ts::DATE AS date,
        CASE WHEN count(r1) OVER h24 >= 12 THEN sum(r1) OVER h24 END AS dom_rain_24h,
        CASE WHEN count(r1) OVER h48 >= 24 THEN sum(r1) OVER h48 END AS dom_rain_48h,
        CASE WHEN count(r1) OVER h72 >= 36 THEN sum(r1) OVER h72 END AS dom_rain_72h,
        CASE WHEN count(r1) OVER h168 >= 84 THEN sum(r1) OVER h168 END AS dom_rain_7d,
        CASE WHEN count(r1) OVER h72 >= 36 THEN max(r1) OVER h72 END AS dom_rain_max1h_72h,
        CASE WHEN count(sd_so) OVER h72 >= 36 THEN sum(sd_so) OVER h72 END AS dom_sun_72h,
        CASE WHEN count(tt_tu) OVER h72 >= 36 THEN avg(tt_tu) OVER h72 END AS dom_airtemp_72h
    FROM (SELECT station_id, unnest(generate_series(first_ts, last_ts, INTERVAL 1 HOUR)) AS ts FROM spans)
    LEFT JOIN silver_weather USING (station_id, ts)
    WINDOW
        h24 AS (PARTITION BY station_id ORDER BY ts ROWS 23 PRECEDING),
        h48 AS (PARTITION BY station_id ORDER BY ts ROWS 47 PRECEDING),
        h72 AS (PARTITION BY station_id ORDER BY ts ROWS 71 PRECEDING),
        h168 AS (PARTITION BY station_id ORDER BY ts ROWS 167 PRECEDING)
    QUALIFY hour(ts) = 23
), days AS (
    SELECT site_id, station_id, first_ts,
        unnest(generate_series(first_ts::DATE - 7, last_ts::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM bathing_sites JOIN spans USING (station_id)
)
SELECT
    site_id,
    date,
    dom_rain_24h, dom_rain_48h, dom_rain_72h, dom_rain_7d, dom_rain_max1h_72h, dom_sun_72h, dom_airtemp_72h,
    sin(2 * pi() * dayofyear(date + 1) / 365.25) AS dom_doy_sin,
    cos(2 * pi() * dayofyear(date + 1) / 365.25) AS dom_doy_cos,
    coalesce(turb, lag(turb) OVER site) AS dom_turb_d1,
    coalesce(cond, lag(cond) OVER site) AS dom_cond_d1,
    coalesce(o2, lag(o2) OVER site) AS dom_o2_d1,
    coalesce(wtemp, lag(wtemp) OVER site) AS dom_wtemp_d1,
    max(turb) OVER (site ROWS 2 PRECEDING) AS dom_turb_max3d,
    CASE WHEN count(cond) OVER (site ROWS 6 PRECEDING) >= 3 THEN avg(cond) OVER (site ROWS 6 PRECEDING) END
        - coalesce(cond, lag(cond) OVER site) AS dom_cond_drop7d
FROM days
LEFT JOIN evenings USING (station_id, date)
LEFT JOIN river_daily_means USING (site_id, date)
WINDOW site AS (PARTITION BY site_id ORDER BY date)
QUALIFY date >= first_ts::DATE
