SELECT datum,
       COALESCE(strftime(try_strptime(datum, '%d/%m/%Y'), '%d/%m/%Y') = datum, false) AS valid,
       count(*) AS n_rows
FROM spray_log GROUP BY datum
