-- Readings per site name and source, zero-filled.
-- Follows the stages of dashboard_stages.sql.
SELECT n.name, s.pollution_source, count(x.name) AS readings
FROM (SELECT DISTINCT name FROM dashboard WHERE name IS NOT NULL) n
CROSS JOIN (SELECT DISTINCT pollution_source FROM dashboard WHERE pollution_source IS NOT NULL) s
LEFT JOIN dashboard x ON x.name = n.name AND x.pollution_source = s.pollution_source
GROUP BY 1, 2
