-- All scores as rows of the prediction table.
-- uses: score_saved_models
SELECT
    site_id, 'ecoli' AS target, prediction_date, feature_date, prediction,
    coalesce(best_model, 'unknown') AS model_name,
    false AS rain_override
FROM score_saved_models JOIN saved_models USING (site_id)
