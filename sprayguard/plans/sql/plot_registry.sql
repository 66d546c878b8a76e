-- uses: treatment_rows
SELECT farm_id, plot, any_value(field) AS field, any_value(variety) AS variety,
       CAST(NULLIF(regexp_extract(plot, '^.* ([0-9]{4})', 1), '') AS INTEGER) AS planting_year,
       min(treated_on) AS first_day, max(treated_on) AS last_day, count(*) AS n_rows
FROM treatment_rows GROUP BY farm_id, plot
