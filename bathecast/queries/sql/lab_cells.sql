-- One row per data line and column of the lab files.
WITH files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF TRIMMED(line) <> ''] AS lines FROM lab_files
), numbered AS (
    SELECT
        * EXCLUDE (csv_text, lines),
        CASE WHEN contains(lines[1], ';') THEN ';' WHEN contains(lines[1], chr(9)) THEN chr(9) ELSE ',' END AS sep,
        generate_subscripts(lines, 1) - 1 AS line_no,
        unnest(lines) AS line
    FROM files
), split AS (
    SELECT *, regexp_extract_all(sep || line, sep || '("(?:[^"]|"")*"|[^' || sep || ']*)', 1) AS fields FROM numbered
), cells AS (
    SELECT
        * EXCLUDE (line, fields),
        generate_subscripts(fields, 1) AS place,
        regexp_replace(unnest(fields), '^"(.*)"$', '\1') AS cell
    FROM split
), headers AS (
    SELECT file_id, upper(TRIMMED(name)) AS column_name, min(place) AS place
    FROM (SELECT *, replace(cell, chr(65279), '') AS name FROM cells WHERE line_no = 0)
    GROUP BY ALL
)
SELECT * EXCLUDE (sep, line, place)
FROM (SELECT * FROM numbered WHERE line_no > 0)
JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, line_no, place, cell FROM cells) USING (file_id, line_no, place)
