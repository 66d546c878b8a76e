-- uses: current_log_rows
SELECT farm_id, file_id, row_no, treated_on, plot,
       CASE WHEN strpos(plot, ' ') = 0 THEN plot ELSE substr(plot, 1, strpos(plot, ' ') - 1) END AS field,
       NULLIF(regexp_extract(plot, ' (.+) [0-9]{4}', 1), '') AS variety,
       product,
       unnest(CASE WHEN reason_text IS NULL THEN [NULL::VARCHAR] ELSE string_split(reason_text, ', ') END) AS reason
FROM current_log_rows
WHERE year(treated_on) = $year
