-- Mean latitude and longitude over readings.
-- Follows the stages of dashboard_stages.sql.
SELECT avg(latitude) AS center_lat, avg(longitude) AS center_lon FROM dashboard
