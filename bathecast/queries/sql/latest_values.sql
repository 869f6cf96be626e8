-- One row per measure of each last delivery, as a number.
-- uses: latest_readings, category_measures
SELECT station_id, ts, ingest_seq, measure, NUMBER(cell) AS value, regexp_matches(measure, '^(tt_|td_|tf_|v_te)')
    AS signed
FROM latest_readings UNPIVOT INCLUDE NULLS (cell FOR measure IN (
    r1, rs_ind, wrtr, tt_tu, rf_tu, sd_so, p, p0, v_te002, v_te005, v_te010, v_te020, v_te050, v_te100,
    absf_std, vp_std, tf_std, p_std, tt_std, rf_std, td_std, atmo_lberg, fd_lberg, fg_lberg, sd_lberg, zenit
))
JOIN category_measures USING (category, measure)
