-- Daily pollutant means over every date of the range.
-- Follows the stages of dashboard_stages.sql.
SELECT CAST(g.d AS DATE) AS date, avg(x.pm2_5) AS pm2_5, avg(x.no2) AS no2, avg(x.so2) AS so2, avg(x.o3) AS o3, avg(x.co) AS co
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM dashboard HAVING count(date) > 0) g
LEFT JOIN dashboard x ON x.date = CAST(g.d AS DATE)
GROUP BY 1
