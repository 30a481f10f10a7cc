-- Map features from stored map responses: ways resolved to their nodes'
-- coordinates in order, and tagged nodes.
WITH map_valid AS (
  SELECT response_id, body FROM map_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), map_raw AS (
  SELECT unnest(CAST(json_extract(body, '$.elements[*]') AS JSON[])) AS e FROM map_valid
), map_elems AS (
  SELECT DISTINCT ON (element_type, element_id)
    json_extract_string(e, '$.type') AS element_type,
    CAST(json_extract_string(e, '$.id') AS BIGINT) AS element_id,
    CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS lat,
    CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS lon,
    CAST(json_extract(e, '$.nodes') AS BIGINT[]) AS nodes,
    json_extract(e, '$.tags') AS tags
  FROM map_raw
  WHERE json_extract_string(e, '$.id') IS NOT NULL
  ORDER BY element_type, element_id
), map_nodes AS (
  SELECT element_id AS node_id, lat, lon FROM map_elems WHERE element_type = 'node'
), way_refs AS (
  SELECT w.element_id, r.pos, r.node_id
  FROM map_elems w, LATERAL (SELECT generate_subscripts(w.nodes, 1) AS pos, unnest(w.nodes) AS node_id) r
  WHERE w.element_type = 'way'
), way_vertices AS (
  SELECT r.element_id,
    list({'lat': n.lat, 'lon': n.lon} ORDER BY r.pos) FILTER (WHERE n.lat IS NOT NULL AND n.lon IS NOT NULL) AS vertices,
    count(*) FILTER (WHERE n.lat IS NULL OR n.lon IS NULL) AS missing_nodes
  FROM way_refs r LEFT JOIN map_nodes n ON r.node_id = n.node_id
  GROUP BY r.element_id
), map_features AS (
  SELECT 'way' AS element_type, w.element_id,
    coalesce(v.vertices, []) AS vertices,
    CAST(coalesce(v.missing_nodes, 0) AS INTEGER) AS missing_nodes,
    coalesce(len(w.nodes) >= 4 AND w.nodes[1] = w.nodes[-1], false) AS closed,
    json_extract_string(w.tags, '$.highway') AS highway,
    json_extract_string(w.tags, '$.landuse') AS landuse
  FROM map_elems w LEFT JOIN way_vertices v USING (element_id)
  WHERE w.element_type = 'way'
  UNION ALL
  SELECT 'node', element_id,
    CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN [{'lat': lat, 'lon': lon}] ELSE [] END,
    0, false, json_extract_string(tags, '$.highway'), json_extract_string(tags, '$.landuse')
  FROM map_elems
  WHERE element_type = 'node' AND tags IS NOT NULL AND json_type(tags) = 'OBJECT' AND len(json_keys(tags)) > 0
)
SELECT element_type, element_id, CAST(len(vertices) AS INTEGER) AS vertex_count, missing_nodes, closed,
  list_min(list_transform(vertices, lambda v: v.lat)) AS min_lat, list_max(list_transform(vertices, lambda v: v.lat)) AS max_lat,
  list_min(list_transform(vertices, lambda v: v.lon)) AS min_lon, list_max(list_transform(vertices, lambda v: v.lon)) AS max_lon,
  highway, landuse
FROM map_features
