SELECT station_id, strftime(ts, '%Y-%m') AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(received_at - ts) > $late_hours * 3600) AS n_late,
       max(epoch(received_at - ts)) / 3600.0 AS max_delay_hours
FROM rain_readings GROUP BY ALL
