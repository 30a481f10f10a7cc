-- Summary statistics of each numeric dashboard column, rounded half-even to 3 places.
-- Follows the stages of dashboard_stages.sql.
  SELECT 'co' AS column_name, count(CAST(co AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(co AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(co AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(co AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(co AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(co AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(co AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(co AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'no' AS column_name, count(CAST(no AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(no AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(no AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(no AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(no AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(no AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(no AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(no AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'no2' AS column_name, count(CAST(no2 AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(no2 AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(no2 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(no2 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(no2 AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(no2 AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(no2 AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(no2 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'o3' AS column_name, count(CAST(o3 AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(o3 AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(o3 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(o3 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(o3 AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(o3 AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(o3 AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(o3 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'so2' AS column_name, count(CAST(so2 AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(so2 AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(so2 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(so2 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(so2 AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(so2 AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(so2 AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(so2 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'pm2_5' AS column_name, count(CAST(pm2_5 AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(pm2_5 AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(pm2_5 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(pm2_5 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(pm2_5 AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(pm2_5 AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(pm2_5 AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(pm2_5 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'pm10' AS column_name, count(CAST(pm10 AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(pm10 AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(pm10 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(pm10 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(pm10 AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(pm10 AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(pm10 AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(pm10 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'nh3' AS column_name, count(CAST(nh3 AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(nh3 AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(nh3 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(nh3 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(nh3 AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(nh3 AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(nh3 AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(nh3 AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'temperature' AS column_name, count(CAST(temperature AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(temperature AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(temperature AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(temperature AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(temperature AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(temperature AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(temperature AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(temperature AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'humidity' AS column_name, count(CAST(humidity AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(humidity AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(humidity AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(humidity AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(humidity AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(humidity AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(humidity AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(humidity AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'wind_speed' AS column_name, count(CAST(wind_speed AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(wind_speed AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(wind_speed AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(wind_speed AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(wind_speed AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(wind_speed AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(wind_speed AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(wind_speed AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'roads_count' AS column_name, count(CAST(roads_count AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(roads_count AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(roads_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(roads_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(roads_count AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(roads_count AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(roads_count AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(roads_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'industrial_count' AS column_name, count(CAST(industrial_count AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(industrial_count AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(industrial_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(industrial_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(industrial_count AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(industrial_count AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(industrial_count AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(industrial_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'agriculture_count' AS column_name, count(CAST(agriculture_count AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(agriculture_count AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(agriculture_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(agriculture_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(agriculture_count AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(agriculture_count AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(agriculture_count AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(agriculture_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'dumps_count' AS column_name, count(CAST(dumps_count AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(dumps_count AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(dumps_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(dumps_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(dumps_count AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(dumps_count AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(dumps_count AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(dumps_count AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'latitude' AS column_name, count(CAST(latitude AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(latitude AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(latitude AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(latitude AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(latitude AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(latitude AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(latitude AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(latitude AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'longitude' AS column_name, count(CAST(longitude AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(longitude AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(longitude AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(longitude AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(longitude AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(longitude AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(longitude AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(longitude AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'hour' AS column_name, count(CAST(hour AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(hour AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(hour AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(hour AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(hour AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(hour AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(hour AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(hour AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
UNION ALL
  SELECT 'month' AS column_name, count(CAST(month AS DOUBLE)) AS count,
    CAST(round_even(CAST(avg(CAST(CAST(month AS DOUBLE) AS DECIMAL(28,10))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS mean, CAST(round_even(CAST(stddev_samp(CAST(month AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS std,
    CAST(round_even(CAST(min(CAST(month AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS min, CAST(round_even(CAST(quantile_cont(CAST(month AS DOUBLE), 0.25) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q25, CAST(round_even(CAST(quantile_cont(CAST(month AS DOUBLE), 0.5) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q50,
    CAST(round_even(CAST(quantile_cont(CAST(month AS DOUBLE), 0.75) AS DECIMAL(38,12)), 3) AS DOUBLE) AS q75, CAST(round_even(CAST(max(CAST(month AS DOUBLE)) AS DECIMAL(38,12)), 3) AS DOUBLE) AS max
  FROM dashboard
