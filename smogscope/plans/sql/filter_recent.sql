-- Dashboard rows of the last 30 days before the latest date (31 dates).
-- Follows the stages of dashboard_stages.sql.
SELECT * FROM dashboard WHERE date >= (SELECT max(date) FROM dashboard) - 30 AND date <= (SELECT max(date) FROM dashboard)
