-- Daily statistics per station, the extremes as a list.
-- uses: daily_statistics
SELECT *
FROM daily_statistics PIVOT (max(value) FOR name IN (
    'r1_mean', 'rs_ind_mean', 'wrtr_mean', 'tt_tu_mean', 'rf_tu_mean', 'sd_so_mean', 'p_mean', 'p0_mean',
    'v_te002_mean', 'v_te005_mean', 'v_te010_mean', 'v_te020_mean', 'v_te050_mean', 'v_te100_mean',
    'absf_std_mean', 'vp_std_mean', 'tf_std_mean', 'p_std_mean', 'tt_std_mean', 'rf_std_mean', 'td_std_mean',
    'atmo_lberg_mean', 'fd_lberg_mean', 'fg_lberg_mean', 'sd_lberg_mean', 'zenit_mean', 'r1_sum', 'sd_so_sum',
    'sd_lberg_sum', 'weather_missing_frac'
))
JOIN (
    SELECT station_id, date, list({'name': name, 'value': value} ORDER BY name) AS extremes
    FROM daily_statistics
    WHERE regexp_matches(name, '_(min|max)$')
    GROUP BY ALL
) USING (station_id, date)
