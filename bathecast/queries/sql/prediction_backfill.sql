-- The prediction table with the days that the last 30 lacked.
-- uses: recent_scored_predictions, normalize_predictions
SELECT * EXCLUDE (row_seq), false AS added FROM normalize_predictions
UNION ALL
SELECT *, true FROM recent_scored_predictions ANTI JOIN normalize_predictions USING (site_id, target, prediction_date)
