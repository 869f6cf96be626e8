-- The AUC of each site's warning model, from mean ranks.
-- uses: scored_labels
SELECT
    site_id,
    count(*) FILTER (pos_neg = 1) AS n_safe,
    count(*) FILTER (pos_neg = 0) AS n_unsafe,
    (sum(mean_rank) FILTER (pos_neg = 0) - n_unsafe * (n_unsafe + 1) / 2) / nullif(n_safe * n_unsafe, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY site_id ORDER BY round(score, 9))
            + (count(*) OVER (PARTITION BY site_id, round(score, 9)) - 1) / 2 AS mean_rank
    FROM scored_labels
    WHERE model_target = 'pos_neg'
)
GROUP BY site_id
