-- Daily mean PM2.5 per site as the AQI and its band.
-- Follows the stages of dashboard_stages.sql.
SELECT name, latitude, longitude, date, readings, mean_pm2_5, aqi,
  CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Satisfactory' WHEN aqi <= 200 THEN 'Moderate'
       WHEN aqi <= 300 THEN 'Poor' WHEN aqi <= 400 THEN 'Very Poor' ELSE 'Severe' END AS aqi_band
FROM (
  SELECT *, CASE
    WHEN mean_pm2_5 <= 30 THEN mean_pm2_5 * 50.0 / 30.0
    WHEN mean_pm2_5 <= 60 THEN 50.0 + (mean_pm2_5 - 30.0) * 50.0 / 30.0
    WHEN mean_pm2_5 <= 90 THEN 100.0 + (mean_pm2_5 - 60.0) * 100.0 / 30.0
    WHEN mean_pm2_5 <= 120 THEN 200.0 + (mean_pm2_5 - 90.0) * 100.0 / 30.0
    WHEN mean_pm2_5 <= 250 THEN 300.0 + (mean_pm2_5 - 120.0) * 100.0 / 130.0
    ELSE 400.0 + (mean_pm2_5 - 250.0) * 100.0 / 130.0 END AS aqi
  FROM (SELECT name, latitude, longitude, date, count(*) AS readings, avg(pm2_5) AS mean_pm2_5
        FROM dashboard WHERE pm2_5 IS NOT NULL GROUP BY 1, 2, 3, 4))
