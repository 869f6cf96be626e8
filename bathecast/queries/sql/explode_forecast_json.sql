-- Every hour of every accepted forecast payload.
WITH answers AS (
    SELECT DISTINCT payload_id, site_id, request_kind, CASE WHEN json_valid(payload)
        THEN payload::JSON -> '$.hourly' END AS hourly
    FROM forecast_payloads
), arrays AS (
    SELECT *, hourly -> '$.time' AS times, json_extract(hourly, [
        'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'apparent_temperature', 'wind_speed_10m',
        'precipitation_probability', 'precipitation', 'rain', 'showers', 'weather_code'
    ]) AS variables
    FROM answers
), elements AS (
    SELECT
        payload_id,
        site_id,
        request_kind,
        unnest(generate_series(1, json_array_length(times)::BIGINT))::INTEGER AS position,
        unnest(times ->> '$[*]') AS stamp,
        unnest(hourly ->> '$.temperature_2m[*]') AS temperature_2m,
        unnest(hourly ->> '$.relative_humidity_2m[*]') AS relative_humidity_2m,
        unnest(hourly ->> '$.dew_point_2m[*]') AS dew_point_2m,
        unnest(hourly ->> '$.apparent_temperature[*]') AS apparent_temperature,
        unnest(hourly ->> '$.wind_speed_10m[*]') AS wind_speed_10m,
        unnest(hourly ->> '$.precipitation_probability[*]') AS precipitation_probability,
        unnest(hourly ->> '$.precipitation[*]') AS precipitation,
        unnest(hourly ->> '$.rain[*]') AS rain,
        unnest(hourly ->> '$.showers[*]') AS showers,
        unnest(hourly ->> '$.weather_code[*]') AS weather_code
    FROM arrays
    WHERE json_type(times) = 'ARRAY' AND len([
        variable FOR variable IN variables
        IF json_type(variable) <> 'NULL' AND (json_type(variable) <> 'ARRAY'
            OR json_array_length(variable) <> json_array_length(times))
    ]) = 0
)
SELECT
    payload_id,
    position,
    site_id,
    request_kind,
    ISO_TIME(stamp) AS weather_time_local,
    NUMBER(temperature_2m) AS temperature_2m,
    NUMBER(relative_humidity_2m) AS relative_humidity_2m,
    NUMBER(dew_point_2m) AS dew_point_2m,
    NUMBER(apparent_temperature) AS apparent_temperature,
    NUMBER(wind_speed_10m) AS wind_speed_10m,
    NUMBER(precipitation_probability) AS precipitation_probability,
    NUMBER(precipitation) AS precipitation,
    NUMBER(rain) AS rain,
    NUMBER(showers) AS showers,
    NUMBER(weather_code) AS weather_code
FROM elements
WHERE weather_time_local IS NOT NULL
