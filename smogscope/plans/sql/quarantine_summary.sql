-- Rejected responses per input table and reason.
WITH air_fetches AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, http_status, body FROM air_responses ORDER BY fetch_id
), weather_fetches AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, http_status, body FROM weather_responses ORDER BY fetch_id
), reasons AS (
  SELECT 'air_responses' AS table_name,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body, '$.list') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$.list') = 0 THEN 'empty_list' END AS reject_reason
  FROM air_fetches
  UNION ALL
  SELECT 'weather_responses',
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' END
  FROM weather_fetches
  UNION ALL
  SELECT 'map_responses',
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' END
  FROM (SELECT DISTINCT ON (response_id) response_id, http_status, body FROM map_responses ORDER BY response_id)
)
SELECT table_name, reject_reason, count(*) AS responses
FROM reasons WHERE reject_reason IS NOT NULL
GROUP BY 1, 2
