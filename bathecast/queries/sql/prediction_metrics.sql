-- Each site's predictions against its lab results.
-- uses: normalize_predictions, apply_rain_override, gold_daily_labels
WITH pairs AS (
    SELECT site_id, variant, prediction, pos_neg = 1 AS safe
    FROM (
        SELECT site_id, target, prediction_date AS date, prediction, 'stored' AS variant FROM normalize_predictions
        UNION ALL
        SELECT site_id, target, prediction_date, prediction, 'overridden' FROM apply_rain_override
    )
    JOIN gold_daily_labels USING (site_id, date)
    WHERE target = 'ecoli' AND pos_neg IS NOT NULL
), classes AS (
    SELECT
        site_id, variant,
        class,
        count(*) FILTER (safe = class) AS n_labels,
        count(*) FILTER (prediction = class) AS n_predictions,
        count(*) FILTER (safe = class AND prediction = class) AS n_right
    FROM (SELECT *, unnest([true, false]) AS class FROM pairs)
    GROUP BY ALL
    HAVING n_labels + n_predictions > 0
)
SELECT
    site_id,
    variant,
    sum(n_labels)::BIGINT AS n,
    sum(n_right) / sum(n_labels) AS accuracy,
    coalesce(max(2 * n_right / (n_labels + n_predictions)) FILTER (class), 0) AS f1,
    avg(2 * n_right / (n_labels + n_predictions)) AS macro_f1,
    avg(n_right / n_labels) FILTER (n_labels > 0) AS balanced_accuracy
FROM classes
GROUP BY ALL
