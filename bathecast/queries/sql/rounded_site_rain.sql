-- The rain of each site's complete days, rounded half to even to one decimal.
-- uses: complete_day_rain
SELECT site_id, date AS prediction_date, round_even(rain_mm::DECIMAL(28, 9), 1)::DOUBLE AS rain_mm_day
FROM bathing_sites JOIN complete_day_rain USING (station_id)
