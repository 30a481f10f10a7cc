-- Wide AQI table from the long-format feeds: full join of air and weather
-- on site and run, land use on name, numbers parsed, pivot by mean.
WITH joined AS (
  SELECT coalesce(a.name, w.name) AS name, coalesce(a.lat, w.lat) AS lat, coalesce(a.lon, w.lon) AS lon,
         a.parameter, a.value, a.timestamp AS t_air, w.timestamp AS t_weather,
         w.temperature, w.humidity, w.wind_speed
  FROM air_long a FULL OUTER JOIN weather_obs w
    ON a.name IS NOT DISTINCT FROM w.name AND a.lat IS NOT DISTINCT FROM w.lat
   AND a.lon IS NOT DISTINCT FROM w.lon AND a.snapshot_id IS NOT DISTINCT FROM w.snapshot_id
), cleaned AS (
  SELECT j.name,
         coalesce(j.lat, u.latitude) AS latitude, coalesce(j.lon, u.longitude) AS longitude,
         coalesce(CASE WHEN j.t_air BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(CAST(j.t_air AS BIGINT) * 1000000) END, CASE WHEN j.t_weather BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(CAST(j.t_weather AS BIGINT) * 1000000) END) AS timestamp,
         j.temperature, j.humidity, j.wind_speed,
         coalesce(u.roads_count, 0) AS roads_count, coalesce(u.industrial_count, 0) AS industrial_count,
         coalesce(u.agriculture_count, 0) AS agriculture_count, coalesce(u.dumps_count, 0) AS dumps_count,
         j.parameter,
         CASE WHEN isnan(TRY_CAST(trim(j.value) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(j.value) AS DOUBLE) END AS v
  FROM joined j LEFT JOIN land_use_counts u ON j.name IS NOT DISTINCT FROM u.name
  WHERE j.parameter IS NOT NULL AND j.value IS NOT NULL
), pivoted AS (
  SELECT name, latitude, longitude, timestamp, temperature, humidity, wind_speed, roads_count, industrial_count, agriculture_count, dumps_count,
    avg(CASE WHEN parameter = 'co' THEN v END) AS co,
    avg(CASE WHEN parameter = 'no' THEN v END) AS no,
    avg(CASE WHEN parameter = 'no2' THEN v END) AS no2,
    avg(CASE WHEN parameter = 'o3' THEN v END) AS o3,
    avg(CASE WHEN parameter = 'so2' THEN v END) AS so2,
    avg(CASE WHEN parameter = 'pm2_5' THEN v END) AS pm2_5,
    avg(CASE WHEN parameter = 'pm10' THEN v END) AS pm10,
    avg(CASE WHEN parameter = 'nh3' THEN v END) AS nh3
  FROM cleaned
  WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
    AND temperature IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL
  GROUP BY name, latitude, longitude, timestamp, temperature, humidity, wind_speed, roads_count, industrial_count, agriculture_count, dumps_count
  HAVING count(v) > 0
), with_aqi AS (
  SELECT *, CASE
    WHEN pm2_5 IS NULL THEN NULL
    WHEN pm2_5 <= 30 THEN pm2_5 * 50.0 / 30.0
    WHEN pm2_5 <= 60 THEN 50.0 + (pm2_5 - 30.0) * 50.0 / 30.0
    WHEN pm2_5 <= 90 THEN 100.0 + (pm2_5 - 60.0) * 100.0 / 30.0
    WHEN pm2_5 <= 120 THEN 200.0 + (pm2_5 - 90.0) * 100.0 / 30.0
    WHEN pm2_5 <= 250 THEN 300.0 + (pm2_5 - 120.0) * 100.0 / 130.0
    ELSE 400.0 + (pm2_5 - 250.0) * 100.0 / 130.0 END AS aqi FROM pivoted
)
SELECT name, latitude, longitude, timestamp, temperature, humidity, wind_speed, roads_count, industrial_count, agriculture_count, dumps_count, co, no, no2, o3, so2, pm2_5, pm10, nh3, aqi,
  CASE
    WHEN aqi IS NULL THEN 'Unknown' WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Satisfactory'
    WHEN aqi <= 200 THEN 'Moderate' WHEN aqi <= 300 THEN 'Poor' WHEN aqi <= 400 THEN 'Very Poor'
    ELSE 'Severe' END AS aqi_category,
  roads_count / (pi() * 4.0) AS road_density
FROM with_aqi
