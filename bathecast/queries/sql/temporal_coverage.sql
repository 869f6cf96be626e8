-- How much of the expected period each station has observed.
-- uses: observed_hours
SELECT
    station_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS observed_hours,
    23040::BIGINT AS expected_hours,
    100.0::DOUBLE * count(*) / 23040 AS coverage,
    date_diff('hour', first_ts, last_ts) + 1 - count(*) AS missing_hours,
    coverage < 80 AS low_coverage,
    20 * missing_hours > date_diff('hour', first_ts, last_ts) + 1 AS large_gaps
FROM observed_hours
GROUP BY station_id
