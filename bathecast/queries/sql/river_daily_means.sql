-- The four model parameters at each site's main gauges.
WITH lines AS (
    SELECT
        site_id,
        DAY_FIRST_TIME(datum)::DATE AS date,
        CASE
            WHEN contains(parameter_name, 'Trübung') THEN 'turb'
            WHEN contains(parameter_name, 'Leitfähigkeit') THEN 'cond'
            WHEN contains(parameter_name, 'Sauerstoff') THEN 'o2'
            WHEN contains(parameter_name, 'Temperatur') THEN 'wtemp'
        END AS parameter,
        replace(replace(tagesmittelwert, '.', ''), ',', '.') AS dotted
    FROM river_readings JOIN bathing_sites USING (site_id)
    WHERE starts_with(messstation, gauge_prefix)
), valid AS (
    SELECT site_id, date, parameter, NUMBER(dotted) AS value
    FROM lines
    WHERE date IS NOT NULL AND parameter IS NOT NULL AND value IS NOT NULL
)
SELECT * FROM valid PIVOT (avg(value) FOR parameter IN ('turb', 'cond', 'o2', 'wtemp'))
