-- The plausible values since the start of history.
-- uses: latest_values
SELECT station_id, ts, measure, CASE WHEN value >= 0 OR (signed AND value > -999) THEN value END AS value
FROM latest_values
WHERE ts >= TIMESTAMP '2023-01-01'
