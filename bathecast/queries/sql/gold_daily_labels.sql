-- One label per site and sampled day.
-- uses: silver_samples
SELECT *, (ecoli <= 500)::INTEGER AS pos_neg
FROM (
    SELECT site_id, datum::DATE AS date, avg(ecoli) AS ecoli, avg(entro) AS entro, count(*) AS n_samples
    FROM silver_samples
    GROUP BY ALL
)
