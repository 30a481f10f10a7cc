-- PM2.5 count, sum and mean per 0.25-degree cell.
-- Follows the stages of dashboard_stages.sql.
SELECT CAST(floor(latitude / 0.25) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.25) AS BIGINT) AS cell_lon,
  count(*) AS readings, sum(pm2_5) AS sum_pm2_5, avg(pm2_5) AS mean_pm2_5
FROM dashboard WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND pm2_5 IS NOT NULL GROUP BY 1, 2
