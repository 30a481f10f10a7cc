-- Minimum and maximum of each model feature over all readings.
-- Follows the stages of dashboard_stages.sql.
SELECT * FROM (VALUES (1, 'hour'), (2, 'day_of_week'), (3, 'month'), (4, 'temperature'), (5, 'humidity'), (6, 'wind_speed'), (7, 'roads_count'), (8, 'industrial_count'), (9, 'agriculture_count'), (10, 'dumps_count'), (11, 'co'), (12, 'nh3'), (13, 'no'), (14, 'no2'), (15, 'o3'), (16, 'pm10'), (17, 'pm2_5'), (18, 'so2')) AS t(position, feature),
LATERAL (SELECT CASE feature WHEN 'hour' THEN hour_lo WHEN 'day_of_week' THEN day_of_week_lo WHEN 'month' THEN month_lo WHEN 'temperature' THEN temperature_lo WHEN 'humidity' THEN humidity_lo WHEN 'wind_speed' THEN wind_speed_lo WHEN 'roads_count' THEN roads_count_lo WHEN 'industrial_count' THEN industrial_count_lo WHEN 'agriculture_count' THEN agriculture_count_lo WHEN 'dumps_count' THEN dumps_count_lo WHEN 'co' THEN co_lo WHEN 'nh3' THEN nh3_lo WHEN 'no' THEN no_lo WHEN 'no2' THEN no2_lo WHEN 'o3' THEN o3_lo WHEN 'pm10' THEN pm10_lo WHEN 'pm2_5' THEN pm2_5_lo WHEN 'so2' THEN so2_lo END AS min_value,
                CASE feature WHEN 'hour' THEN hour_hi WHEN 'day_of_week' THEN day_of_week_hi WHEN 'month' THEN month_hi WHEN 'temperature' THEN temperature_hi WHEN 'humidity' THEN humidity_hi WHEN 'wind_speed' THEN wind_speed_hi WHEN 'roads_count' THEN roads_count_hi WHEN 'industrial_count' THEN industrial_count_hi WHEN 'agriculture_count' THEN agriculture_count_hi WHEN 'dumps_count' THEN dumps_count_hi WHEN 'co' THEN co_hi WHEN 'nh3' THEN nh3_hi WHEN 'no' THEN no_hi WHEN 'no2' THEN no2_hi WHEN 'o3' THEN o3_hi WHEN 'pm10' THEN pm10_hi WHEN 'pm2_5' THEN pm2_5_hi WHEN 'so2' THEN so2_hi END AS max_value FROM ranges)
