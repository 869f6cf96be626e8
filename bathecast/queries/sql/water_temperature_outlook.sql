-- Each site's water temperature for today and tomorrow.
-- uses: gold_hourly, local_day_bounds
WITH readings AS (
    SELECT site_id, today, ts, [entry.value FOR entry IN river IF entry.code = main_code || '_Temperatur'][1]
        AS water_temp
    FROM gold_hourly JOIN bathing_sites USING (site_id) JOIN local_day_bounds USING (site_id)
    WHERE water_temp IS NOT NULL
), taken AS (
    SELECT site_id, ts, water_temp, false AS is_fallback FROM readings WHERE ts::DATE = today
    UNION ALL
    SELECT site_id, today + max(ts)::TIME, arg_max(water_temp, ts), true
    FROM readings
    WHERE ts::DATE BETWEEN today - 10 AND today - 1
        AND site_id NOT IN (SELECT site_id FROM readings WHERE ts::DATE = today)
    GROUP BY site_id, today
)
SELECT site_id, unnest([ts, ts + INTERVAL 1 DAY]) AS ts, water_temp, is_fallback FROM taken
