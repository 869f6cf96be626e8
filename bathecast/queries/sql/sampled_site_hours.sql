-- Weather, river and lab values per site and hour, with each sample's origin.
-- uses: silver_weather, river_series, silver_samples
WITH river_days AS (
    SELECT
        site_id,
        date::TIMESTAMP AS since,
        max(date) OVER (PARTITION BY site_id)::TIMESTAMP AS record_end,
        coalesce(list({'code': code, 'value': value} ORDER BY code) FILTER (value IS NOT NULL), []) AS river
    FROM river_series
    GROUP BY site_id, date
), hours AS (
    SELECT site_id, silver_weather.* EXCLUDE (station_id) FROM bathing_sites JOIN silver_weather USING (station_id)
)
SELECT hours.*, ecoli, entro, river, file_id, line_no
FROM hours
ASOF JOIN river_days ON hours.site_id = river_days.site_id AND ts >= since
LEFT JOIN silver_samples ON hours.site_id = silver_samples.site_id AND ts = datum
WHERE ts BETWEEN TIMESTAMP '2024-01-01' AND record_end
