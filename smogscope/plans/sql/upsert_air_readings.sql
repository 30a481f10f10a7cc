-- Current air table: per site and run, the fetch with the latest fetched_at
-- (ties to the larger fetch id) among successful fetches.
WITH fetched AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, timezone('UTC', fetched_at) AS fetched_at FROM air_responses ORDER BY fetch_id
), parsed AS (
  WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, name, latitude, longitude, http_status, body
    FROM air_responses
    ORDER BY fetch_id
  ), valid AS (
    SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS j
    FROM fetches
  ), firsts AS (
    SELECT *,
      CASE WHEN j IS NOT NULL AND json_type(j, '$.list') = 'ARRAY' AND json_array_length(j, '$.list') > 0
           THEN json_extract(j, '$.list[0]') END AS e
    FROM valid
  )
  SELECT fetch_id, snapshot_id, name, latitude, longitude,
    CASE WHEN json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.dt') AS BIGINT) END AS timestamp,
    CASE WHEN json_type(e, '$.components.co') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.co') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.co') AS DOUBLE) END AS co,
    CASE WHEN json_type(e, '$.components.no') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.no') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.no') AS DOUBLE) END AS no,
    CASE WHEN json_type(e, '$.components.no2') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.no2') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.no2') AS DOUBLE) END AS no2,
    CASE WHEN json_type(e, '$.components.o3') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.o3') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.o3') AS DOUBLE) END AS o3,
    CASE WHEN json_type(e, '$.components.so2') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.so2') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.so2') AS DOUBLE) END AS so2,
    CASE WHEN json_type(e, '$.components.pm2_5') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.pm2_5') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.pm2_5') AS DOUBLE) END AS pm2_5,
    CASE WHEN json_type(e, '$.components.pm10') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.pm10') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.pm10') AS DOUBLE) END AS pm10,
    CASE WHEN json_type(e, '$.components.nh3') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.nh3') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.nh3') AS DOUBLE) END AS nh3
  FROM firsts
  WHERE e IS NOT NULL
), ranked AS (
  SELECT p.*, f.fetched_at,
    row_number() OVER (PARTITION BY p.name, p.latitude, p.longitude, p.snapshot_id
                       ORDER BY f.fetched_at DESC, p.fetch_id DESC) AS rn
  FROM parsed p JOIN fetched f USING (fetch_id)
)
SELECT name, latitude, longitude, snapshot_id, fetch_id, fetched_at, timestamp, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM ranked WHERE rn = 1
