-- Each usable saved model applied to its site's feature days.
-- uses: domain_features
WITH models AS (
    SELECT *, coalesce(lower(TRIMMED(target_name)), 'ecoli') AS model_target
    FROM saved_models
    WHERE (model_target = 'ecoli'
        OR (model_target = 'pos_neg' AND coalesce(lower(TRIMMED(task)), '') IN ('', 'binary_classification')))
        AND isfinite(intercept)
        AND len(features) > 0
        AND len(features) = len([
            term FOR term IN features
            IF isfinite(term.median) AND isfinite(term.mean) AND isfinite(term.std) AND isfinite(term.coef)
                AND term.std <> 0
        ])
), sums AS (
    SELECT site_id, date, sum(coef * (coalesce(value, median) - mean) / std) AS total
    FROM (SELECT site_id, unnest(features, recursive := true) FROM models)
    JOIN (SELECT site_id, date FROM domain_features) USING (site_id)
    LEFT JOIN (FROM domain_features UNPIVOT (value FOR feature IN (COLUMNS('^dom_')))) USING (site_id, date, feature)
    GROUP BY ALL
)
SELECT
    site_id,
    date AS feature_date,
    date + 1 AS prediction_date,
    model_target,
    CASE model_target WHEN 'ecoli' THEN intercept + total
        ELSE 1 / (1 + exp(-(intercept + total + coalesce(shift, 0)))) END AS score,
    CASE model_target WHEN 'ecoli' THEN score <= coalesce(ecoli_threshold, 500) ELSE score < 0.35 END AS prediction
FROM sums JOIN models USING (site_id)
