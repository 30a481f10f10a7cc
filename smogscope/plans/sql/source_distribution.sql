-- Count, share and rank per health category and per source.
-- Follows the stages of dashboard_stages.sql.
SELECT kind, value, count, 100.0 * count / sum(count) OVER (PARTITION BY kind) AS pct,
  CAST(row_number() OVER (PARTITION BY kind ORDER BY count DESC, value) AS INTEGER) AS rank
FROM (SELECT 'aqi_category' AS kind, aqi_category AS value, count(*) AS count FROM dashboard WHERE aqi_category IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'pollution_source', pollution_source, count(*) FROM dashboard WHERE pollution_source IS NOT NULL GROUP BY 2)
