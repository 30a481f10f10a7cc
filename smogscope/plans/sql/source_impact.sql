-- Per source: rounded PM2.5 mean and peak, count, NO2 and SO2 means.
-- Follows the stages of dashboard_stages.sql.
SELECT CAST(row_number() OVER (ORDER BY mean_pm2_5 DESC NULLS LAST, pollution_source) AS INTEGER) AS rank, *
FROM (
  SELECT pollution_source, CAST(round_even(CAST(avg(CAST(pm2_5 AS DECIMAL(28,10))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS mean_pm2_5, CAST(round_even(CAST(max(pm2_5) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_pm2_5, count(pm2_5) AS readings,
    CAST(round_even(CAST(avg(CAST(no2 AS DECIMAL(28,10))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS mean_no2, CAST(round_even(CAST(avg(CAST(so2 AS DECIMAL(28,10))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS mean_so2
  FROM dashboard WHERE pollution_source IS NOT NULL GROUP BY pollution_source)
