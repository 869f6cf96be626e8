-- The prediction log as a keyed table.
-- uses: prediction_history
SELECT *
FROM (
    SELECT
        site_id,
        regexp_replace(lower(TRIMMED(target_name)), '^pos_neg$', 'ecoli') AS target,
        ISO_TIME(prediction_date)::DATE AS prediction_date,
        ISO_TIME(feature_date)::DATE AS feature_date,
        prediction,
        model_name,
        coalesce(lower(TRIMMED(rain_override)) = 'true', false) AS rain_override,
        row_seq
    FROM prediction_history JOIN (SELECT row_seq, model_name FROM prediction_log) USING (row_seq)
)
WHERE target <> '' AND prediction_date IS NOT NULL AND prediction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, target, prediction_date ORDER BY row_seq DESC) = 1
