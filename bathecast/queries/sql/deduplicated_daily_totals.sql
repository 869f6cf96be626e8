-- Daily rain and sunshine from each hour's latest valid value.
-- uses: stamped_readings
WITH cells AS (
    SELECT station_id, category, ts, ingest_seq, CASE category WHEN 'precipitation' THEN r1 WHEN 'sun' THEN sd_so END
        AS cell
    FROM stamped_readings
), hours AS (
    SELECT *, NUMBER(cell) AS value
    FROM cells
    WHERE value >= 0
    QUALIFY row_number() OVER (PARTITION BY station_id, category, ts ORDER BY ingest_seq DESC) = 1
)
SELECT
    station_id,
    ts::DATE AS date,
    sum(value) FILTER (category = 'precipitation') AS r1_mm_day,
    sum(value) FILTER (category = 'sun') / 60 AS sd_so_hours_day
FROM hours
GROUP BY ALL
