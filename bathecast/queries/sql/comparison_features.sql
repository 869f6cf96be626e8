-- The comparison's features with their counts and training medians.
-- uses: gold_training_dataset, chronological_holdout
WITH plain AS (
    SELECT
        site_id,
        date,
        COLUMNS('^dom_'),
        dayofyear(date)::DOUBLE AS day_of_year,
        year(date)::DOUBLE AS year,
        month(date)::DOUBLE AS month,
        sin(2 * pi() * dayofyear(date) / 365.25) AS doy_sin,
        cos(2 * pi() * dayofyear(date) / 365.25) AS doy_cos
    FROM gold_training_dataset
), cells AS (
    SELECT site_id, date, feature, value FROM plain UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (site_id, date))))
    UNION ALL
    SELECT site_id, date, unnest(weather_features).name, unnest(weather_features).value FROM gold_training_dataset
)
SELECT
    feature,
    count(*) AS n_values,
    count(*) FILTER (NOT is_holdout) AS n_train_values,
    median(value) FILTER (NOT is_holdout) AS train_median
FROM cells LEFT JOIN chronological_holdout USING (site_id, date)
WHERE value IS NOT NULL
GROUP BY feature
