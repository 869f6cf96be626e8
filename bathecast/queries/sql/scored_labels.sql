-- The scores that have a lab result for their day.
-- uses: score_saved_models, gold_daily_labels
SELECT site_id, model_target, score, ecoli, pos_neg
FROM score_saved_models JOIN (SELECT *, date AS prediction_date FROM gold_daily_labels) USING (site_id, prediction_date)
WHERE ecoli IS NOT NULL
