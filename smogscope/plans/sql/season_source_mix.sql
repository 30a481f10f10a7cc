-- Readings per season and source with each source's share of the season.
-- Follows the stages of dashboard_stages.sql.
SELECT season, pollution_source, readings,
  CASE WHEN sum(readings) OVER (PARTITION BY season) > 0 THEN 100.0 * readings / sum(readings) OVER (PARTITION BY season) END AS pct
FROM (
  SELECT z.season, s.pollution_source, count(x.season) AS readings
  FROM (VALUES ('Winter'), ('Spring'), ('Summer'), ('Fall')) z(season)
  CROSS JOIN (SELECT DISTINCT pollution_source FROM dashboard WHERE pollution_source IS NOT NULL) s
  LEFT JOIN dashboard x ON x.season = z.season AND x.pollution_source = s.pollution_source
  GROUP BY 1, 2)
