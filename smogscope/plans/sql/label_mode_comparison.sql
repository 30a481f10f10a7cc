-- Rows per label under raw-calendar and scaled-calendar rules.
-- Follows the stages of dashboard_stages.sql.
, own_scaled AS (
  SELECT r.hour, r.month, CASE WHEN hour_hi = hour_lo THEN 0.0 ELSE (hour - hour_lo) / (hour_hi - hour_lo) END AS s_hour, CASE WHEN month_hi = month_lo THEN 0.0 ELSE (month - month_lo) / (month_hi - month_lo) END AS s_month, CASE WHEN so2_hi = so2_lo THEN 0.0 ELSE (so2 - so2_lo) / (so2_hi - so2_lo) END AS s_so2, CASE WHEN no2_hi = no2_lo THEN 0.0 ELSE (no2 - no2_lo) / (no2_hi - no2_lo) END AS s_no2, CASE WHEN pm2_5_hi = pm2_5_lo THEN 0.0 ELSE (pm2_5 - pm2_5_lo) / (pm2_5_hi - pm2_5_lo) END AS s_pm2_5, CASE WHEN industrial_count_hi = industrial_count_lo THEN 0.0 ELSE (industrial_count - industrial_count_lo) / (industrial_count_hi - industrial_count_lo) END AS s_industrial_count, CASE WHEN roads_count_hi = roads_count_lo THEN 0.0 ELSE (roads_count - roads_count_lo) / (roads_count_hi - roads_count_lo) END AS s_roads_count, CASE WHEN agriculture_count_hi = agriculture_count_lo THEN 0.0 ELSE (agriculture_count - agriculture_count_lo) / (agriculture_count_hi - agriculture_count_lo) END AS s_agriculture_count
  FROM readings r, ranges
), labels AS (
  SELECT
    CASE
      WHEN s_so2 > 0.6 AND s_industrial_count > 0.5 THEN 'Industrial'
      WHEN s_no2 > 0.6 AND hour IN (7, 8, 9, 10, 17, 18, 19, 20) AND s_roads_count > 0.5 THEN 'Vehicular'
      WHEN s_pm2_5 > 0.5 AND month IN (3, 4, 5, 10, 11) AND s_agriculture_count > 0.5 THEN 'Agricultural Burning'
      WHEN s_pm2_5 < 0.2 AND s_no2 < 0.2 AND s_so2 < 0.2 THEN 'Natural/Low'
      ELSE 'Mixed/Other' END AS raw_label,
    CASE
      WHEN s_so2 > 0.6 AND s_industrial_count > 0.5 THEN 'Industrial'
      WHEN s_no2 > 0.6 AND s_hour IN (7, 8, 9, 10, 17, 18, 19, 20) AND s_roads_count > 0.5 THEN 'Vehicular'
      WHEN s_pm2_5 > 0.5 AND s_month IN (3, 4, 5, 10, 11) AND s_agriculture_count > 0.5 THEN 'Agricultural Burning'
      WHEN s_pm2_5 < 0.2 AND s_no2 < 0.2 AND s_so2 < 0.2 THEN 'Natural/Low'
      ELSE 'Mixed/Other' END AS scaled_label
  FROM own_scaled
)
SELECT l.pollution_source,
  (SELECT count(*) FROM labels WHERE raw_label = l.pollution_source) AS raw_calendar_count,
  (SELECT count(*) FROM labels WHERE scaled_label = l.pollution_source) AS scaled_calendar_count
FROM (VALUES ('Industrial'), ('Vehicular'), ('Agricultural Burning'), ('Natural/Low'), ('Mixed/Other')) l(pollution_source)
