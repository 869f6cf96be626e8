-- The prediction table with the last 30 days predicted anew.
-- uses: recent_scored_predictions, normalize_predictions
SELECT * EXCLUDE (row_seq), 'kept' AS action
FROM normalize_predictions ANTI JOIN recent_scored_predictions USING (site_id, target, prediction_date)
UNION ALL
SELECT fresh.*, CASE WHEN row_seq IS NULL THEN 'added' ELSE 'replaced' END
FROM recent_scored_predictions AS fresh LEFT JOIN normalize_predictions USING (site_id, target, prediction_date)
