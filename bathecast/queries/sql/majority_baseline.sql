-- How the commoner training class does on each fold and the holdout.
-- uses: expanding_folds, chronological_holdout
WITH used AS (
    SELECT fold, role = 'validate' AS is_test, safe FROM expanding_folds JOIN chronological_holdout USING (row_index)
    UNION ALL
    SELECT -1, is_holdout, safe FROM chronological_holdout
), pairs AS (
    SELECT *
    FROM (
        SELECT fold, count(*) AS n_train, avg(safe::INTEGER) > 0.5 AS prediction
        FROM used
        WHERE NOT is_test
        GROUP BY ALL
    )
    JOIN (SELECT fold, safe FROM used WHERE is_test) USING (fold)
), classes AS (
    SELECT
        fold, n_train, prediction,
        class,
        count(*) FILTER (safe = class) AS n_labels,
        count(*) FILTER (prediction = class) AS n_predictions,
        count(*) FILTER (safe = class AND prediction = class) AS n_right
    FROM (SELECT *, unnest([true, false]) AS class FROM pairs)
    GROUP BY ALL
    HAVING n_labels + n_predictions > 0
)
SELECT
    fold,
    n_train,
    sum(n_labels)::BIGINT AS n_test,
    prediction AS predicted_safe,
    sum(n_right) / sum(n_labels) AS accuracy,
    coalesce(max(2 * n_right / (n_labels + n_predictions)) FILTER (class), 0) AS f1,
    avg(2 * n_right / (n_labels + n_predictions)) AS macro_f1,
    avg(n_right / n_labels) FILTER (n_labels > 0) AS balanced_accuracy
FROM classes
GROUP BY ALL
