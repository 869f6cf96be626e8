-- Weights that balance safe and unsafe samples.
-- uses: silver_samples
SELECT
    site_id,
    safe,
    n_samples,
    CASE WHEN min(n_samples) OVER site > 0 THEN sum(n_samples) OVER site / (2 * n_samples) END AS site_weight,
    CASE WHEN min(n_pooled) OVER () > 0 THEN sum(n_samples) OVER () / (2 * n_pooled) END AS pooled_weight
FROM (
    SELECT site_id, safe, count(*) FILTER ((ecoli <= 500) = safe) AS n_samples, sum(n_samples) OVER (PARTITION BY safe)
        AS n_pooled
    FROM (SELECT *, unnest([true, false]) AS safe FROM silver_samples WHERE ecoli IS NOT NULL)
    GROUP BY site_id, safe
)
WINDOW site AS (PARTITION BY site_id)
