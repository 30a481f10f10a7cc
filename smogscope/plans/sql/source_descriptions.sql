-- Profile of each pollution source in the dashboard rows, Mixed/Other when unknown.
-- Follows the stages of dashboard_stages.sql.
SELECT s.pollution_source,
  coalesce(p.description, f.description) AS description,
  CASE WHEN p.source IS NOT NULL THEN p.key_indicators ELSE f.key_indicators END AS key_indicators,
  coalesce(p.chemical_signature, f.chemical_signature) AS chemical_signature,
  coalesce(p.mitigation, f.mitigation) AS mitigation,
  p.source IS NULL AS fallback
FROM (SELECT DISTINCT pollution_source FROM dashboard WHERE pollution_source IS NOT NULL) s
LEFT JOIN source_profiles p ON p.source = s.pollution_source
LEFT JOIN (SELECT * FROM source_profiles WHERE source = 'Mixed/Other') f ON true
