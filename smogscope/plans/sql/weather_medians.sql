-- Exact medians of the weather measures over all successful weather fetches.
WITH weather AS (
  WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, name, latitude, longitude, http_status, body
    FROM weather_responses
    ORDER BY fetch_id
  ), valid AS (
    SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS j
    FROM fetches
  )
  SELECT fetch_id, snapshot_id, name, latitude, longitude,
    CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.dt') AS BIGINT) END AS timestamp,
    CASE WHEN json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(j, '$.main.temp') AS DOUBLE)) THEN CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE)) THEN CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN json_type(j, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE)) THEN CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) END AS wind_speed
  FROM valid
  WHERE j IS NOT NULL
)
SELECT median(temperature) AS temperature_median, median(humidity) AS humidity_median, median(wind_speed) AS wind_speed_median
FROM weather
