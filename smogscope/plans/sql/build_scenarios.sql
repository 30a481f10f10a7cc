-- Completed scenarios: one per id; missing (null or NaN) features from the
-- named preset, else defaults; season submitted, else preset's, else Summer.
WITH subs AS (
  SELECT DISTINCT ON (scenario_id) * FROM scenarios ORDER BY scenario_id
)
SELECT s.scenario_id, timezone('UTC', s.submitted_at) AS submitted_at, s.preset, coalesce(s.season, p.season, 'Summer') AS season,
  coalesce(CASE WHEN (isnan(s.hour) OR lower(CAST(s.hour AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.hour END, p.hour, 12.0) AS hour,
  coalesce(CASE WHEN (isnan(s.day_of_week) OR lower(CAST(s.day_of_week AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.day_of_week END, p.day_of_week, 3.0) AS day_of_week,
  coalesce(CASE WHEN (isnan(s.month) OR lower(CAST(s.month AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.month END, p.month, 6.0) AS month,
  coalesce(CASE WHEN (isnan(s.temperature) OR lower(CAST(s.temperature AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.temperature END, p.temperature, 20.0) AS temperature,
  coalesce(CASE WHEN (isnan(s.humidity) OR lower(CAST(s.humidity AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.humidity END, p.humidity, 50.0) AS humidity,
  coalesce(CASE WHEN (isnan(s.wind_speed) OR lower(CAST(s.wind_speed AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.wind_speed END, p.wind_speed, 5.0) AS wind_speed,
  coalesce(CASE WHEN (isnan(s.roads_count) OR lower(CAST(s.roads_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.roads_count END, p.roads_count, 0.3) AS roads_count,
  coalesce(CASE WHEN (isnan(s.industrial_count) OR lower(CAST(s.industrial_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.industrial_count END, p.industrial_count, 0.3) AS industrial_count,
  coalesce(CASE WHEN (isnan(s.agriculture_count) OR lower(CAST(s.agriculture_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.agriculture_count END, p.agriculture_count, 0.3) AS agriculture_count,
  coalesce(CASE WHEN (isnan(s.dumps_count) OR lower(CAST(s.dumps_count AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.dumps_count END, p.dumps_count, 0.3) AS dumps_count,
  coalesce(CASE WHEN (isnan(s.co) OR lower(CAST(s.co AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.co END, p.co, 0.3) AS co,
  coalesce(CASE WHEN (isnan(s.nh3) OR lower(CAST(s.nh3 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.nh3 END, p.nh3, 0.3) AS nh3,
  coalesce(CASE WHEN (isnan(s.no) OR lower(CAST(s.no AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.no END, p.no, 0.3) AS no,
  coalesce(CASE WHEN (isnan(s.no2) OR lower(CAST(s.no2 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.no2 END, p.no2, 0.3) AS no2,
  coalesce(CASE WHEN (isnan(s.o3) OR lower(CAST(s.o3 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.o3 END, p.o3, 0.3) AS o3,
  coalesce(CASE WHEN (isnan(s.pm10) OR lower(CAST(s.pm10 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.pm10 END, p.pm10, 0.3) AS pm10,
  coalesce(CASE WHEN (isnan(s.pm2_5) OR lower(CAST(s.pm2_5 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.pm2_5 END, p.pm2_5, 0.3) AS pm2_5,
  coalesce(CASE WHEN (isnan(s.so2) OR lower(CAST(s.so2 AS VARCHAR)) LIKE '%nan%') THEN NULL ELSE s.so2 END, p.so2, 0.3) AS so2
FROM subs s LEFT JOIN scenario_presets p ON s.preset = p.preset
