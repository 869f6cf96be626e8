-- Which rows each fold trains and validates on.
-- uses: chronological_holdout
WITH training AS (
    SELECT *, count(*) OVER () AS n, least(5, greatest(2, count(*) OVER () // 8)) AS k
    FROM chronological_holdout
    WHERE NOT is_holdout
)
SELECT fold, row_index, CASE WHEN row_index < n - (k - fold) * size THEN 'train' ELSE 'validate' END AS role, site_id,
    date
FROM (SELECT *, n // (k + 1) AS size, unnest(range(k))::INTEGER AS fold FROM training)
WHERE row_index < n - (k - fold - 1) * size
