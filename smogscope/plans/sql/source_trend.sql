-- Readings per date and source over dates and sources present, zero-filled.
-- Follows the stages of dashboard_stages.sql.
SELECT d.date, s.pollution_source, count(x.date) AS readings
FROM (SELECT DISTINCT date FROM dashboard WHERE date IS NOT NULL) d
CROSS JOIN (SELECT DISTINCT pollution_source FROM dashboard WHERE pollution_source IS NOT NULL) s
LEFT JOIN dashboard x ON x.date = d.date AND x.pollution_source = s.pollution_source
GROUP BY 1, 2
