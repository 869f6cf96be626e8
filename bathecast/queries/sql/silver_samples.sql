-- The samples of the yearly lab files.
-- uses: lab_cells
WITH cells AS (
    SELECT *, regexp_replace(replace(cell, ',', '.'), '[^0-9.-]', '', 'g') AS digits
    FROM lab_cells
    WHERE regexp_full_match(file_name, 'messungen_[0-9]{4}\.csv') AND column_name IN ('DATUM', 'ECOLI', 'ENTRO')
), parsed AS (
    SELECT *, NUMBER(digits) AS value, coalesce(ISO_TIME(cell), DAY_FIRST_TIME(cell)) AS moment FROM cells
)
SELECT
    file_id,
    line_no::INTEGER AS line_no,
    site_id,
    max(moment) FILTER (column_name = 'DATUM') AS datum,
    max(value) FILTER (column_name = 'ECOLI' AND value >= 0) AS ecoli,
    max(value) FILTER (column_name = 'ENTRO' AND value >= 0) AS entro
FROM parsed
GROUP BY ALL
HAVING count(*) = 3 AND datum IS NOT NULL
