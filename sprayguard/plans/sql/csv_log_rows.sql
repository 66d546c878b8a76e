-- Fields of each line by the names in its file's header.
WITH heads AS (
    SELECT csv_id, min(line_no) AS head_no, arg_min(line, line_no) AS head FROM csv_logs GROUP BY csv_id
), rows AS (
    SELECT l.*, ',' || h.head AS head, ',' || l.line AS text
    FROM csv_logs l JOIN heads h ON h.csv_id = l.csv_id AND l.line_no > h.head_no
    WHERE l.line <> ''
), taken AS (
    SELECT csv_id, farm_id, jahr, line_no,
           [CASE WHEN f[1] = '"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
            FOR f IN regexp_extract_all(head, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS names,
           [CASE WHEN f[1] = '"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
            FOR f IN regexp_extract_all(text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM rows
    WHERE regexp_full_match(head, '(?:,(?:"(?:[^"]|"")*"|[^",]*))+')
      AND regexp_full_match(text, '(?:,(?:"(?:[^"]|"")*"|[^",]*))+')
)
SELECT csv_id, farm_id, jahr, line_no,
       NULLIF(fields[list_position(names, 'Datum')], '') AS datum,
       NULLIF(fields[list_position(names, 'Anlage')], '') AS anlage,
       NULLIF(fields[list_position(names, 'Mittel')], '') AS mittel,
       NULLIF(fields[list_position(names, 'Grund')], '') AS grund,
       NULLIF(fields[list_position(names, 'Menge')], '') AS menge,
       NULLIF(fields[list_position(names, 'Einheit')], '') AS einheit,
       NULLIF(fields[list_position(names, 'Bemerkung')], '') AS bemerkung
FROM taken
