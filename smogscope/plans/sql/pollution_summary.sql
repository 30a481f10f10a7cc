-- Headline figures over all dashboard rows.
-- Follows the stages of dashboard_stages.sql.
SELECT avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5,
  coalesce((SELECT pollution_source FROM dashboard WHERE pollution_source IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Insufficient Data') AS dominant_source,
  count(*) AS readings, count(DISTINCT name) AS sites,
  100.0 * count(*) FILTER (WHERE aqi_category IN ('Unhealthy', 'Very Unhealthy', 'Hazardous')) / count(*) AS unhealthy_pct
FROM dashboard HAVING count(*) > 0
