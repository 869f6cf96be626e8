-- What a 30-day backfill would add per site.
-- uses: forecast_backfill, prediction_backfill, local_day_bounds
SELECT *
FROM (
    SELECT site_id, count(*) FILTER (added) AS weather_added, count(added) AS weather_total
    FROM bathing_sites LEFT JOIN forecast_backfill USING (site_id)
    GROUP BY ALL
)
JOIN (
    SELECT
        site_id,
        count(*) FILTER (added) AS predictions_added,
        count(added) AS predictions_total,
        30 - count(*) FILTER (target = 'ecoli' AND prediction_date BETWEEN window_start AND today) AS skipped_days
    FROM local_day_bounds LEFT JOIN prediction_backfill USING (site_id)
    GROUP BY ALL
) USING (site_id)
