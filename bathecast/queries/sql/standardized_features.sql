-- The warning model's inputs, imputed and standardised.
-- uses: gold_training_dataset
WITH imputed AS (
    SELECT site_id, date, feature, value IS NULL AS imputed, coalesce(value, median(value) OVER (PARTITION BY feature))
        AS x
    FROM gold_training_dataset UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^dom_')))
    WHERE ecoli IS NOT NULL
)
SELECT
    site_id, date, feature, imputed,
    CASE WHEN min(x) OVER own = max(x) OVER own THEN 0 ELSE (x - avg(x) OVER own) / stddev_pop(x) OVER own END AS z
FROM imputed
WHERE x IS NOT NULL
WINDOW own AS (PARTITION BY feature)
