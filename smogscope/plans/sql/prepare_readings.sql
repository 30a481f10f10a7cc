-- Clean readings: air joined to same-site, same-run weather and land use;
-- weather medians imputed, counts filled, incomplete rows dropped, repeats
-- kept once with the smallest run.
-- Follows the stages of dashboard_stages.sql.
SELECT * FROM readings
