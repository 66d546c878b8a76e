-- uses: current_exports
-- Log rows of the chosen export files of the year, parsed but not split.
SELECT l.farm_id, l.file_id, l.row_no, l.datum, l.anlage, l.mittel, l.grund, l.menge, l.einheit,
       CASE WHEN regexp_matches(l.datum, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$$')
            THEN CAST(try_strptime(l.datum, '%d/%m/%Y') AS DATE) END AS treated_on,
       replace(l.anlage, 'Neuacker Klein', 'Neuacker') AS plot,
       l.mittel AS product,
       CASE WHEN lower(l.mittel) = 'yaravita stopit' THEN 'Ca-Düngung'
            WHEN lower(l.mittel) IN ('epso combitop', 'epso top') THEN 'Bittersalz'
            WHEN lower(l.mittel) IN ('ats', 'supreme n') THEN 'Chemisches Ausdünnen'
            ELSE l.grund END AS reason_text
FROM spray_log l
WHERE l.file_id IN (SELECT file_id FROM current_exports WHERE year = $year)
