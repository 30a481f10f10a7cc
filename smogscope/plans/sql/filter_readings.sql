-- Dashboard rows of Mixed/Other dated 2025-03-01 to 2025-05-31.
-- Follows the stages of dashboard_stages.sql.
SELECT * FROM dashboard WHERE pollution_source = 'Mixed/Other' AND date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
