-- Each measure's latest valid value per station and hour.
-- uses: stamped_readings, category_measures
WITH delivered AS (
    SELECT station_id, ts, ingest_seq, measure, NUMBER(cell) AS value, regexp_matches(measure, '^(tt_|td_|tf_|v_te)')
        AS signed
    FROM stamped_readings UNPIVOT INCLUDE NULLS (cell FOR measure IN (
        r1, rs_ind, wrtr, tt_tu, rf_tu, sd_so, p, p0, v_te002, v_te005, v_te010, v_te020, v_te050, v_te100,
        absf_std, vp_std, tf_std, p_std, tt_std, rf_std, td_std, atmo_lberg, fd_lberg, fg_lberg, sd_lberg, zenit
    ))
    JOIN category_measures USING (category, measure)
), valid AS (
    SELECT station_id, ts, measure, CASE WHEN value < 0 AND NOT signed THEN 0 ELSE value END AS value
    FROM delivered
    WHERE value > -999
    QUALIFY row_number() OVER (PARTITION BY station_id, ts, measure ORDER BY ingest_seq DESC) = 1
)
SELECT *
FROM (SELECT station_id, ts, count(*) AS n_rows FROM stamped_readings GROUP BY ALL)
LEFT JOIN (FROM valid PIVOT (max(value) FOR measure IN (
    'r1', 'rs_ind', 'wrtr', 'tt_tu', 'rf_tu', 'sd_so', 'p', 'p0', 'v_te002', 'v_te005', 'v_te010', 'v_te020',
    'v_te050', 'v_te100', 'absf_std', 'vp_std', 'tf_std', 'p_std', 'tt_std', 'rf_std', 'td_std', 'atmo_lberg',
    'fd_lberg', 'fg_lberg', 'sd_lberg', 'zenit'
))) USING (station_id, ts)
