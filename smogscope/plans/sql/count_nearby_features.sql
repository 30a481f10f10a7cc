-- Features of each kind meeting each site's 2 km search square.
-- Follows the stages of dashboard_stages.sql.
SELECT * FROM land_use
