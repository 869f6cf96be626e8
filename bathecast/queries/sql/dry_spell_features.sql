-- Wet days, days since rain, dry-spell temperature and cooling degree days.
-- uses: fill_short_gaps
SELECT
    station_id,
    date,
    coalesce(rain >= 0.1, false)::INTEGER AS wet_day,
    CASE WHEN rain IS NOT NULL THEN count(*) FILTER (rain < 1) OVER spell END::INTEGER AS days_since_rain,
    avg(temperature) OVER spell AS mean_temp_dry_spell,
    sum(CASE WHEN temperature > 18 THEN temperature - 18 WHEN temperature <= 18 THEN 0 END)
        OVER (PARTITION BY station_id ORDER BY date ROWS 6 PRECEDING) AS air_temp_cdd_7d
FROM (
    SELECT *, max(date) FILTER (rain >= 1) OVER (PARTITION BY station_id ORDER BY date) AS last_rain
    FROM (SELECT station_id, date, round(r1_sum, 6) AS rain, tt_tu_mean AS temperature FROM fill_short_gaps)
)
WINDOW spell AS (PARTITION BY station_id, last_rain ORDER BY date)
