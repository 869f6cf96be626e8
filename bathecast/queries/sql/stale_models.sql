-- Whether and why each site's model needs retraining.
-- uses: gold_daily_labels
SELECT site_id, current_rows, current_max_date, reason IS NOT NULL AS stale, reason
FROM (
    SELECT sites.*, CASE
        WHEN saved_models.site_id IS NULL THEN 'missing'
        WHEN task IS DISTINCT FROM 'binary_classification' THEN 'task'
        WHEN current_rows > coalesce(training_row_count, 0) THEN 'rows'
        WHEN current_max_date > coalesce(ISO_TIME(training_max_date)::DATE, DATE '-infinity') THEN 'date'
    END AS reason
    FROM (
        SELECT site_id, count(pos_neg) AS current_rows, max(date) FILTER (pos_neg IS NOT NULL) AS current_max_date
        FROM bathing_sites LEFT JOIN gold_daily_labels USING (site_id)
        GROUP BY ALL
    ) AS sites
    LEFT JOIN saved_models ON sites.site_id = saved_models.site_id
)
