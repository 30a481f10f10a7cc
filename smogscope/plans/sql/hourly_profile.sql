-- Mean PM2.5, NO2 and SO2 per hour that occurs.
-- Follows the stages of dashboard_stages.sql.
SELECT hour, avg(pm2_5) AS pm2_5, avg(no2) AS no2, avg(so2) AS so2 FROM dashboard WHERE hour IS NOT NULL GROUP BY hour
