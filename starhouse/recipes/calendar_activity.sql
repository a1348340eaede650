SELECT c.date_id, year(c.day)::INT AS year, month(c.day)::INT AS month, day(c.day)::INT AS day,
       week(c.day)::INT AS week, monthname(c.day) AS month_name, dayname(c.day) AS weekday_name,
       quarter(c.day)::INT AS quarter, count(log_id) AS event_count
FROM calendar c LEFT JOIN logged ON acted_at::DATE = c.day
GROUP BY c.date_id, c.day
