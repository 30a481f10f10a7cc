-- Site statistics over the last 7 days of data.
-- Follows the stages of dashboard_stages.sql.
, recent AS (SELECT * FROM dashboard WHERE date >= (SELECT max(date) FROM dashboard) - 7 AND date <= (SELECT max(date) FROM dashboard))
SELECT CAST(row_number() OVER (ORDER BY mean_pm2_5 DESC NULLS LAST, name) AS INTEGER) AS rank, *
FROM (
  SELECT d.name, CAST(round_even(CAST(avg(CAST(pm2_5 AS DECIMAL(28,10))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS mean_pm2_5, CAST(round_even(CAST(max(pm2_5) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_pm2_5, count(pm2_5) AS readings,
    coalesce((SELECT pollution_source FROM recent x WHERE x.name = d.name AND pollution_source IS NOT NULL
              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Unknown') AS dominant_source
  FROM recent d WHERE d.name IS NOT NULL GROUP BY d.name)
