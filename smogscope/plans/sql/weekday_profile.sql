-- Mean PM2.5 per weekday, seven rows from Monday.
-- Follows the stages of dashboard_stages.sql.
SELECT CAST(w.i AS INTEGER) AS day_of_week, w.day_name, avg(d.pm2_5) AS pm2_5
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) w(i, day_name)
LEFT JOIN dashboard d ON d.day_of_week = w.i
GROUP BY 1, 2
