-- Identity columns and the 18 features rescaled to 0..1 with the fitted ranges.
-- Follows the stages of dashboard_stages.sql.
SELECT snapshot_id, name, latitude, longitude, timestamp,
  CASE WHEN hour_hi = hour_lo THEN 0.0 ELSE (hour - hour_lo) / (hour_hi - hour_lo) END AS hour,
  CASE WHEN day_of_week_hi = day_of_week_lo THEN 0.0 ELSE (day_of_week - day_of_week_lo) / (day_of_week_hi - day_of_week_lo) END AS day_of_week,
  CASE WHEN month_hi = month_lo THEN 0.0 ELSE (month - month_lo) / (month_hi - month_lo) END AS month,
  CASE WHEN temperature_hi = temperature_lo THEN 0.0 ELSE (temperature - temperature_lo) / (temperature_hi - temperature_lo) END AS temperature,
  CASE WHEN humidity_hi = humidity_lo THEN 0.0 ELSE (humidity - humidity_lo) / (humidity_hi - humidity_lo) END AS humidity,
  CASE WHEN wind_speed_hi = wind_speed_lo THEN 0.0 ELSE (wind_speed - wind_speed_lo) / (wind_speed_hi - wind_speed_lo) END AS wind_speed,
  CASE WHEN roads_count_hi = roads_count_lo THEN 0.0 ELSE (roads_count - roads_count_lo) / (roads_count_hi - roads_count_lo) END AS roads_count,
  CASE WHEN industrial_count_hi = industrial_count_lo THEN 0.0 ELSE (industrial_count - industrial_count_lo) / (industrial_count_hi - industrial_count_lo) END AS industrial_count,
  CASE WHEN agriculture_count_hi = agriculture_count_lo THEN 0.0 ELSE (agriculture_count - agriculture_count_lo) / (agriculture_count_hi - agriculture_count_lo) END AS agriculture_count,
  CASE WHEN dumps_count_hi = dumps_count_lo THEN 0.0 ELSE (dumps_count - dumps_count_lo) / (dumps_count_hi - dumps_count_lo) END AS dumps_count,
  CASE WHEN co_hi = co_lo THEN 0.0 ELSE (co - co_lo) / (co_hi - co_lo) END AS co,
  CASE WHEN nh3_hi = nh3_lo THEN 0.0 ELSE (nh3 - nh3_lo) / (nh3_hi - nh3_lo) END AS nh3,
  CASE WHEN no_hi = no_lo THEN 0.0 ELSE (no - no_lo) / (no_hi - no_lo) END AS no,
  CASE WHEN no2_hi = no2_lo THEN 0.0 ELSE (no2 - no2_lo) / (no2_hi - no2_lo) END AS no2,
  CASE WHEN o3_hi = o3_lo THEN 0.0 ELSE (o3 - o3_lo) / (o3_hi - o3_lo) END AS o3,
  CASE WHEN pm10_hi = pm10_lo THEN 0.0 ELSE (pm10 - pm10_lo) / (pm10_hi - pm10_lo) END AS pm10,
  CASE WHEN pm2_5_hi = pm2_5_lo THEN 0.0 ELSE (pm2_5 - pm2_5_lo) / (pm2_5_hi - pm2_5_lo) END AS pm2_5,
  CASE WHEN so2_hi = so2_lo THEN 0.0 ELSE (so2 - so2_lo) / (so2_hi - so2_lo) END AS so2
FROM readings, ranges
