-- The 15 highest PM2.5 readings at or above 50.
-- Follows the stages of dashboard_stages.sql.
SELECT CAST(row_number() OVER (ORDER BY pm2_5 DESC, name, latitude, longitude, snapshot_id) AS INTEGER) AS rank,
  timestamp, name, latitude, longitude, snapshot_id, pollution_source, CAST(round_even(CAST(pm2_5 AS DECIMAL(38,12)), 2) AS DOUBLE) AS pm2_5, aqi_category,
  CAST(round_even(CAST(no2 AS DECIMAL(38,12)), 2) AS DOUBLE) AS no2, CAST(round_even(CAST(so2 AS DECIMAL(38,12)), 2) AS DOUBLE) AS so2
FROM dashboard WHERE pm2_5 >= 50
ORDER BY pm2_5 DESC, name, latitude, longitude, snapshot_id LIMIT 15
