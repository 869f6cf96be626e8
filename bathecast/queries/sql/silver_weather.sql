-- Clean weather per station and hour.
-- uses: clean_values, latest_readings
SELECT hours.*, solar.mess_datum_woz
FROM clean_values PIVOT (max(value) FOR measure IN (
    'r1', 'rs_ind', 'wrtr', 'tt_tu', 'rf_tu', 'sd_so', 'p', 'p0', 'v_te002', 'v_te005', 'v_te010', 'v_te020',
    'v_te050', 'v_te100', 'absf_std', 'vp_std', 'tf_std', 'p_std', 'tt_std', 'rf_std', 'td_std', 'atmo_lberg',
    'fd_lberg', 'fg_lberg', 'sd_lberg', 'zenit'
)) AS hours
LEFT JOIN (SELECT * FROM latest_readings WHERE category = 'solar') AS solar USING (station_id, ts)
JOIN (SELECT station_id, ts, count(value) AS n_values FROM clean_values GROUP BY ALL) USING (station_id, ts)
WHERE n_values > 0 OR solar.mess_datum_woz IS NOT NULL
