-- Each site's daily history of the chart series.
-- uses: fill_short_gaps, deduplicated_daily_totals, water_quality_series
WITH water AS (
    SELECT * REPLACE (CASE WHEN date > min(date) OVER (PARTITION BY site_id) THEN date ELSE DATE '0001-01-01' END
        AS date)
    FROM water_quality_series
), weather AS (
    SELECT *
    FROM bathing_sites JOIN fill_short_gaps USING (station_id)
    LEFT JOIN deduplicated_daily_totals USING (station_id, date)
)
SELECT
    site_id, date, v_te005_mean, v_te050_mean, water_temp, tt_tu_mean, rf_tu_mean,
    coalesce(r1_mm_day, r1_sum) AS r1_mm_day,
    coalesce(sd_so_hours_day, sd_so_sum / 60, 0) AS sd_so_hours_day,
    conductivity,
    oxygen,
    CASE WHEN turbidity > 25 THEN 25 ELSE turbidity END AS turbidity,
    ph
FROM weather ASOF LEFT JOIN water USING (site_id, date)
