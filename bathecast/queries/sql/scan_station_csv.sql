-- The cleaned values of the station files.
-- uses: station_cells
WITH times AS (
    SELECT file_id, line_no, CASE WHEN column_name = 'DATUM' THEN ISO_TIME(cell) ELSE HOUR_STAMP(cell) END AS ts
    FROM (
        SELECT *, list_position(
            ['DATUM', 'MESS_DATUM', 'MESS_DATUM_BEGINN', 'MESS_DATUM_BEG', 'MESS_DATUM_ANFANG'], column_name
        ) AS preference
        FROM station_cells
    )
    WHERE preference > 0
    QUALIFY preference = min(preference) OVER (PARTITION BY file_id)
)
SELECT
    file_id,
    line_no::INTEGER AS line_no,
    column_name,
    station_id,
    ts,
    CASE WHEN parsed >= 0 OR (regexp_matches(column_name, '^(TT_|TD_|TF_|V_TE)') AND parsed > -999) THEN parsed END
        AS value
FROM (SELECT *, NUMBER(cell) AS parsed FROM station_cells)
JOIN times USING (file_id, line_no)
WHERE ts IS NOT NULL
    AND NOT contains(lower(file_name), 'regen_rollups')
    AND column_name NOT IN ('DATUM', 'EOR', 'STATIONS_ID')
    AND NOT (starts_with(column_name, 'MESS_DATUM') OR starts_with(column_name, 'QN_') OR ends_with(column_name, '_Y'))
