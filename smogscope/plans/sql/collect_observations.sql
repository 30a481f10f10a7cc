-- Rows written and distinct responses rejected per collected table.
-- Follows the stages of dashboard_stages.sql.
, air_fetches AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, http_status, body FROM air_responses ORDER BY fetch_id
), weather_fetches AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, http_status, body FROM weather_responses ORDER BY fetch_id
), map_bad AS (
  SELECT DISTINCT response_id FROM map_responses
  WHERE http_status IS DISTINCT FROM 200 OR body IS NULL OR NOT json_valid(body)
)
SELECT 'air' AS table_name, (SELECT count(*) FROM air) AS rows_written,
  (SELECT count(*) FROM air_fetches WHERE fetch_id NOT IN (SELECT fetch_id FROM air)) AS rows_rejected
UNION ALL
SELECT 'weather', (SELECT count(*) FROM weather),
  (SELECT count(*) FROM weather_fetches WHERE fetch_id NOT IN (SELECT fetch_id FROM weather))
UNION ALL
SELECT 'land_use', (SELECT count(*) FROM land_use), (SELECT count(*) FROM map_bad)
