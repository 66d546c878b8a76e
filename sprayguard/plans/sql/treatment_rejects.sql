-- uses: current_log_rows
SELECT farm_id, file_id, row_no, datum, anlage, mittel, grund,
       CASE WHEN treated_on IS NULL THEN 'bad_date' ELSE 'missing_key' END AS reject_reason
FROM current_log_rows
WHERE treated_on IS NULL
   OR (year(treated_on) = $year
       AND (plot IS NULL OR regexp_extract(plot, ' (.+) [0-9]{4}', 1) = '' OR product IS NULL OR reason_text IS NULL))
