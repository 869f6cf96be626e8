-- Which measure belongs to which category.
SELECT category, unnest(measures) AS measure
FROM (VALUES
    ('precipitation', ['r1', 'rs_ind', 'wrtr']),
    ('air_temperature', ['tt_tu', 'rf_tu']),
    ('sun', ['sd_so']),
    ('pressure', ['p', 'p0']),
    ('soil_temperature', ['v_te002', 'v_te005', 'v_te010', 'v_te020', 'v_te050', 'v_te100']),
    ('moisture', ['absf_std', 'vp_std', 'tf_std', 'p_std', 'tt_std', 'rf_std', 'td_std']),
    ('solar', ['atmo_lberg', 'fd_lberg', 'fg_lberg', 'sd_lberg', 'zenit'])
) AS categories(category, measures)
