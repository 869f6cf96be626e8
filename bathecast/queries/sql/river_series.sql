-- One value per site, day and river series.
WITH lines AS (
    SELECT
        site_id,
        DAY_FIRST_TIME(datum)::DATE AS date,
        upper(messstation[1]) || lower(messstation[2]) || '_' || upper(gewaesser[1]) || lower(gewaesser[2]) || '_'
            || string_split(parameter_name, 'bei ')[1]
                .replace(' ', '').replace('ä', 'ae').replace('ö', 'oe').replace('ü', 'ue').replace('ß', 'ss') AS code,
        replace(tagesmittelwert, ',', '.') AS dotted
    FROM river_readings
)
SELECT site_id, date, code, CASE WHEN count(*) = 1 THEN max(NUMBER(dotted)) END AS value, count(*) AS n_rows
FROM lines
WHERE date IS NOT NULL AND code IS NOT NULL
GROUP BY ALL
