-- Flags and clipped values of every station on the complete hourly grid.
-- uses: latest_values, latest_readings
WITH grid AS (
    SELECT station_id, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-08-17 23:00:00',
        INTERVAL 1 HOUR)) AS ts
    FROM (SELECT DISTINCT station_id FROM latest_values)
), flags AS (
    SELECT station_id, ts, category, CASE WHEN value > -999 THEN greatest(value, 0) END AS value
    FROM (SELECT station_id, ts, 'qn_' || category AS category, NUMBER(qn) AS value FROM latest_readings)
), clipped AS (
    SELECT station_id, ts, measure, CASE WHEN value <= -999 THEN NULL WHEN value < 0 AND NOT signed THEN 0
        ELSE value END AS value
    FROM latest_values
)
SELECT *
FROM grid
LEFT JOIN (FROM flags PIVOT (max(value) FOR category IN (
    'qn_precipitation', 'qn_air_temperature', 'qn_sun', 'qn_pressure', 'qn_soil_temperature', 'qn_moisture',
    'qn_solar'
))) USING (station_id, ts)
LEFT JOIN (FROM clipped PIVOT (max(value) FOR measure IN (
    'r1', 'rs_ind', 'wrtr', 'tt_tu', 'rf_tu', 'sd_so', 'p', 'p0', 'v_te002', 'v_te005', 'v_te010', 'v_te020',
    'v_te050', 'v_te100', 'absf_std', 'vp_std', 'tf_std', 'p_std', 'tt_std', 'rf_std', 'td_std', 'atmo_lberg',
    'fd_lberg', 'fg_lberg', 'sd_lberg', 'zenit'
))) USING (station_id, ts)
LEFT JOIN (SELECT station_id, ts, mess_datum_woz FROM latest_readings WHERE category = 'solar') USING (station_id, ts)
