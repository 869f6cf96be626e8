-- Completeness and value statistics per station and hourly column.
-- uses: bronze_hourly
SELECT
    station_id,
    column_name,
    count(*) AS total,
    count(*) - count(value) AS missing,
    100.0::DOUBLE * count(value) / count(*) AS completeness,
    coalesce(min(value), 0) AS min_value,
    coalesce(max(value), 0) AS max_value,
    coalesce(avg(value), 0) AS mean_value,
    count(*) FILTER (value = 0) AS zeros,
    count(*) FILTER (value < 0) AS negatives
FROM bronze_hourly
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (station_id, ts, mess_datum_woz))))
GROUP BY ALL
UNION ALL
SELECT
    station_id, 'mess_datum_woz', count(*), count(*) - count(mess_datum_woz),
    100.0::DOUBLE * count(mess_datum_woz) / count(*), NULL, NULL, NULL, NULL, NULL
FROM bronze_hourly
GROUP BY station_id
