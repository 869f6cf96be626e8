-- The scored predictions within each site's last 30 days.
-- uses: scored_predictions, local_day_bounds
SELECT scored_predictions.*
FROM scored_predictions JOIN local_day_bounds USING (site_id)
WHERE prediction_date BETWEEN window_start AND today
