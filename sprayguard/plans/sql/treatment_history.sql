-- uses: current_exports, csv_log_rows
WITH logs AS (
    SELECT 'export' AS source, l.file_id AS source_id, l.row_no, l.farm_id, c.year AS log_year,
           l.datum, l.anlage, l.mittel, l.grund
    FROM spray_log l JOIN current_exports c ON c.file_id = l.file_id
    UNION ALL
    SELECT 'csv', r.csv_id, r.line_no, r.farm_id, r.jahr, r.datum, r.anlage, r.mittel, r.grund
    FROM csv_log_rows r
    WHERE NOT EXISTS (SELECT 1 FROM current_exports c WHERE c.farm_id = r.farm_id AND c.year = r.jahr)
), parsed AS (
    SELECT source, source_id, row_no, farm_id, log_year,
           CASE WHEN regexp_matches(datum, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$$')
                THEN CAST(try_strptime(datum, '%d/%m/%Y') AS DATE) END AS treated_on,
           replace(anlage, 'Neuacker Klein', 'Neuacker') AS plot,
           mittel AS product,
           CASE WHEN lower(mittel) = 'yaravita stopit' THEN 'Ca-Düngung'
                WHEN lower(mittel) IN ('epso combitop', 'epso top') THEN 'Bittersalz'
                WHEN lower(mittel) IN ('ats', 'supreme n') THEN 'Chemisches Ausdünnen'
                ELSE grund END AS reason_text
    FROM logs
)
SELECT source, source_id, row_no, farm_id, CAST(year(treated_on) AS INTEGER) AS year, treated_on, plot,
       CASE WHEN strpos(plot, ' ') = 0 THEN plot ELSE substr(plot, 1, strpos(plot, ' ') - 1) END AS field,
       NULLIF(regexp_extract(plot, ' (.+) [0-9]{4}', 1), '') AS variety,
       product,
       unnest(CASE WHEN reason_text IS NULL THEN [NULL::VARCHAR] ELSE string_split(reason_text, ', ') END) AS reason
FROM parsed
WHERE year(treated_on) = log_year
