-- uses: gold_daily_features
WITH inputs AS (
    SELECT site_id, date, dom_turb_d1,
        list_filter(weather_features, lambda entry: entry.name = 'r1_sum_3d')[1].value AS r1_sum_3d,
        coalesce(dom_rain_48h, avg(dom_rain_48h) OVER (), 0) AS rain,
        coalesce(dom_sun_72h, avg(dom_sun_72h) OVER (), 0) AS sun
    FROM gold_daily_features
),
scores AS (
    SELECT 'runoff_formula' AS model_name, site_id, date,
        100 + 40 * r1_sum_3d + 5 * coalesce(dom_turb_d1, 10) + 1.37 AS score
    FROM inputs
    UNION ALL
    SELECT 'sun_classifier', site_id, date, 1 / (1 + exp(0.4 * rain - 0.001 * sun - 0.2505)) FROM inputs
)
SELECT model_name, site_id, date AS feature_date, date + 1 AS prediction_date, score,
    if(model_name = 'runoff_formula', score <= 500, score >= 0.5) AS prediction
FROM scores
