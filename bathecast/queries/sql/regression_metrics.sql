-- The errors of each site's count model.
-- uses: scored_labels
SELECT
    site_id,
    count(*) AS n,
    sqrt(avg((ecoli - score) ** 2)) AS rmse,
    avg(abs(ecoli - score)) AS mae,
    CASE WHEN count(DISTINCT ecoli) > 1 THEN 1 - sum((ecoli - score) ** 2) / sum((ecoli - site_mean) ** 2) END AS r2
FROM (SELECT *, avg(ecoli) OVER (PARTITION BY site_id) AS site_mean FROM scored_labels WHERE model_target = 'ecoli')
GROUP BY site_id
