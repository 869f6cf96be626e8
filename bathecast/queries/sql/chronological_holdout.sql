-- The labelled days in time order, the last fifth held out.
-- uses: gold_daily_labels
SELECT
    site_id,
    date,
    row_number() OVER (ORDER BY date, site_id) - 1 AS row_index,
    row_number() OVER (ORDER BY date DESC, site_id DESC) <= (count(*) OVER () + 4) // 5 AS is_holdout,
    pos_neg = 1 AS safe,
    CASE WHEN pos_neg = 1 THEN 0.2 ELSE 0.8 END::DOUBLE AS weight,
    dayofyear(date)::INTEGER AS day_of_year,
    year(date)::INTEGER AS year,
    month(date)::INTEGER AS month,
    sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
    cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
FROM gold_daily_labels
WHERE pos_neg IS NOT NULL
QUALIFY count(*) OVER () >= 10 AND min(pos_neg) OVER () < max(pos_neg) OVER ()
