-- Distinct site names and sources, numbered in code-point order.
-- Follows the stages of dashboard_stages.sql.
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE C) AS INTEGER) AS position
FROM (SELECT DISTINCT 'site' AS kind, name AS value FROM dashboard WHERE name IS NOT NULL
      UNION ALL SELECT DISTINCT 'source', pollution_source FROM dashboard WHERE pollution_source IS NOT NULL)
