-- Readings with rule labels, calendar attributes and PM2.5 category.
-- Follows the stages of dashboard_stages.sql.
SELECT * FROM dashboard
