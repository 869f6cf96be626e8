-- Gapless daily lab counts and water series per site.
-- uses: gold_masterdata
WITH sources AS (
    SELECT site_id, unnest([
        {'name': 'ecoli', 'codes': ['ecoli']},
        {'name': 'entro', 'codes': ['entro']},
        {'name': 'water_temp', 'codes': [main_code || '_Temperatur', second_code || '_Temperatur']},
        {'name': 'turbidity', 'codes': [main_code || '_Truebung,quantitativ', second_code || '_Truebung,quantitativ']},
        {'name': 'conductivity', 'codes': [second_code || '_ElektrischeLeitfaehigkeit',
            main_code || '_ElektrischeLeitfaehigkeit']},
        {'name': 'oxygen', 'codes': [second_code || '_Sauerstoff', main_code || '_Sauerstoff']},
        {'name': 'ph', 'codes': [second_code || '_pH-Wert', main_code || '_pH-Wert']}
    ], max_depth := 2)
    FROM bathing_sites
), days AS (
    SELECT site_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM gold_masterdata
    GROUP BY site_id
), picked AS (
    SELECT wanted.site_id, wanted.date, name, coalesce(preferred.mean_value, other.mean_value) AS value
    FROM (FROM days JOIN sources USING (site_id)) AS wanted
    LEFT JOIN gold_masterdata AS preferred
        ON preferred.site_id = wanted.site_id AND preferred.date = wanted.date AND preferred.series = codes[1]
    LEFT JOIN gold_masterdata AS other
        ON other.site_id = wanted.site_id AND other.date = wanted.date AND other.series = codes[2]
), filled AS (
    SELECT site_id, date, name, coalesce(
        last_value(value IGNORE NULLS) OVER (PARTITION BY site_id, name ORDER BY date),
        last_value(value IGNORE NULLS) OVER (PARTITION BY site_id, name ORDER BY date DESC)
    ) AS value
    FROM picked
)
SELECT *
FROM filled PIVOT (max(value) FOR name IN ('ecoli', 'entro', 'water_temp', 'turbidity', 'conductivity', 'oxygen', 'ph'))
