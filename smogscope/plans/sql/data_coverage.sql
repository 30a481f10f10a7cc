-- Date span, rows, latest time and sites of the dashboard rows.
-- Follows the stages of dashboard_stages.sql.
SELECT min(date) AS first_date, max(date) AS last_date,
  CAST(max(date) - min(date) + 1 AS INTEGER) AS day_span, count(*) AS readings, max(timestamp) AS latest_timestamp,
  count(DISTINCT name) AS sites
FROM dashboard HAVING count(*) > 0
