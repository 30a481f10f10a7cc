-- From stored responses to dashboard rows, one stage after the other.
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
), sites AS (
  SELECT DISTINCT name, latitude, longitude FROM stations
), squares AS (
  SELECT name, latitude, longitude,
    latitude - degrees(2000.0 / 6371009.0) AS y0, latitude + degrees(2000.0 / 6371009.0) AS y1,
    longitude - degrees(2000.0 / 6371009.0) / cos(radians(latitude)) AS x0,
    longitude + degrees(2000.0 / 6371009.0) / cos(radians(latitude)) AS x1
  FROM sites
), feats AS (
  SELECT *,
    highway IS NOT NULL AS is_road,
    coalesce(landuse = 'industrial', false) AS is_industrial,
    coalesce(landuse = 'farmland', false) AS is_farmland,
    coalesce(landuse = 'landfill', false) AS is_landfill,
    closed AND landuse IS NOT NULL AND highway IS NULL AS is_area,
    list_min(list_transform(vertices, lambda v: v.lat)) AS min_lat, list_max(list_transform(vertices, lambda v: v.lat)) AS max_lat,
    list_min(list_transform(vertices, lambda v: v.lon)) AS min_lon, list_max(list_transform(vertices, lambda v: v.lon)) AS max_lon
  FROM map_features
  WHERE len(vertices) > 0
    AND (highway IS NOT NULL OR landuse IN ('industrial', 'farmland', 'landfill'))
), candidates AS (
  SELECT s.name, s.latitude, s.longitude, s.x0, s.x1, s.y0, s.y1, f.*,
    list_transform(range(1, len(f.vertices) + CASE WHEN f.is_area THEN 1 ELSE 0 END),
      lambda i: {'ax': f.vertices[i].lon, 'ay': f.vertices[i].lat,
            'bx': f.vertices[i % len(f.vertices) + 1].lon, 'by': f.vertices[i % len(f.vertices) + 1].lat}) AS segs
  FROM squares s JOIN feats f
    ON f.min_lat <= s.y1 AND f.max_lat >= s.y0 AND f.min_lon <= s.x1 AND f.max_lon >= s.x0
), tested AS (
  SELECT *,
    (len(vertices) = 1 AND vertices[1].lon BETWEEN x0 AND x1 AND vertices[1].lat BETWEEN y0 AND y1)
    OR (len(vertices) > 1 AND (
      len(list_filter(segs, lambda g:
        least(g.ax, g.bx) <= x1 AND greatest(g.ax, g.bx) >= x0
        AND least(g.ay, g.by) <= y1 AND greatest(g.ay, g.by) >= y0
        AND least((g.bx - g.ax) * (y0 - g.ay) - (g.by - g.ay) * (x0 - g.ax),
                  (g.bx - g.ax) * (y0 - g.ay) - (g.by - g.ay) * (x1 - g.ax),
                  (g.bx - g.ax) * (y1 - g.ay) - (g.by - g.ay) * (x0 - g.ax),
                  (g.bx - g.ax) * (y1 - g.ay) - (g.by - g.ay) * (x1 - g.ax)) <= 0
        AND greatest((g.bx - g.ax) * (y0 - g.ay) - (g.by - g.ay) * (x0 - g.ax),
                     (g.bx - g.ax) * (y0 - g.ay) - (g.by - g.ay) * (x1 - g.ax),
                     (g.bx - g.ax) * (y1 - g.ay) - (g.by - g.ay) * (x0 - g.ax),
                     (g.bx - g.ax) * (y1 - g.ay) - (g.by - g.ay) * (x1 - g.ax)) >= 0)) > 0
      OR (is_area AND list_sum(list_transform(segs, lambda g:
        CASE WHEN ((g.ax > (x0 + x1) / 2) <> (g.bx > (x0 + x1) / 2))
              AND ((y0 + y1) / 2 < (g.by - g.ay) * ((x0 + x1) / 2 - g.ax) / (g.bx - g.ax) + g.ay)
             THEN 1 ELSE 0 END)) % 2 = 1)
    )) AS hit
  FROM candidates
), land_use AS (
  SELECT s.name, s.latitude, s.longitude,
    CAST(count(*) FILTER (WHERE t.hit AND t.is_road) AS BIGINT) AS roads_count,
    CAST(count(*) FILTER (WHERE t.hit AND t.is_industrial) AS BIGINT) AS industrial_count,
    CAST(count(*) FILTER (WHERE t.hit AND t.is_farmland) AS BIGINT) AS agriculture_count,
    CAST(count(*) FILTER (WHERE t.hit AND t.is_landfill) AS BIGINT) AS dumps_count
  FROM sites s LEFT JOIN tested t
    ON s.name = t.name AND s.latitude = t.latitude AND s.longitude = t.longitude
  GROUP BY s.name, s.latitude, s.longitude
), air AS (
  WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, name, latitude, longitude, http_status, body
    FROM air_responses
    ORDER BY fetch_id
  ), valid AS (
    SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS j
    FROM fetches
  ), firsts AS (
    SELECT *,
      CASE WHEN j IS NOT NULL AND json_type(j, '$.list') = 'ARRAY' AND json_array_length(j, '$.list') > 0
           THEN json_extract(j, '$.list[0]') END AS e
    FROM valid
  )
  SELECT fetch_id, snapshot_id, name, latitude, longitude,
    CASE WHEN json_type(e, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(e, '$.dt') AS BIGINT) END AS timestamp,
    CASE WHEN json_type(e, '$.components.co') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.co') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.co') AS DOUBLE) END AS co,
    CASE WHEN json_type(e, '$.components.no') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.no') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.no') AS DOUBLE) END AS no,
    CASE WHEN json_type(e, '$.components.no2') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.no2') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.no2') AS DOUBLE) END AS no2,
    CASE WHEN json_type(e, '$.components.o3') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.o3') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.o3') AS DOUBLE) END AS o3,
    CASE WHEN json_type(e, '$.components.so2') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.so2') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.so2') AS DOUBLE) END AS so2,
    CASE WHEN json_type(e, '$.components.pm2_5') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.pm2_5') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.pm2_5') AS DOUBLE) END AS pm2_5,
    CASE WHEN json_type(e, '$.components.pm10') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.pm10') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.pm10') AS DOUBLE) END AS pm10,
    CASE WHEN json_type(e, '$.components.nh3') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(e, '$.components.nh3') AS DOUBLE)) THEN CAST(json_extract_string(e, '$.components.nh3') AS DOUBLE) END AS nh3
  FROM firsts
  WHERE e IS NOT NULL
), weather AS (
  WITH fetches AS (
    SELECT DISTINCT ON (fetch_id) fetch_id, snapshot_id, name, latitude, longitude, http_status, body
    FROM weather_responses
    ORDER BY fetch_id
  ), valid AS (
    SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS j
    FROM fetches
  )
  SELECT fetch_id, snapshot_id, name, latitude, longitude,
    CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.dt') AS BIGINT) END AS timestamp,
    CASE WHEN json_type(j, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(j, '$.main.temp') AS DOUBLE)) THEN CAST(json_extract_string(j, '$.main.temp') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j, '$.main.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE)) THEN CAST(json_extract_string(j, '$.main.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN json_type(j, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND NOT isnan(CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE)) THEN CAST(json_extract_string(j, '$.wind.speed') AS DOUBLE) END AS wind_speed
  FROM valid
  WHERE j IS NOT NULL
), joined AS (
  SELECT a.snapshot_id, a.name, a.latitude, a.longitude, a.co, a.no, a.no2, a.o3, a.so2, a.pm2_5, a.pm10, a.nh3,
    w.temperature, w.humidity, w.wind_speed,
    u.roads_count, u.industrial_count, u.agriculture_count, u.dumps_count,
    CASE WHEN coalesce(a.timestamp, w.timestamp) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(CAST(coalesce(a.timestamp, w.timestamp) AS BIGINT) * 1000000) END AS timestamp
  FROM air a
  LEFT JOIN weather w
    ON a.name IS NOT DISTINCT FROM w.name AND a.latitude IS NOT DISTINCT FROM w.latitude
   AND a.longitude IS NOT DISTINCT FROM w.longitude AND a.snapshot_id IS NOT DISTINCT FROM w.snapshot_id
  LEFT JOIN land_use u
    ON a.name IS NOT DISTINCT FROM u.name AND a.latitude IS NOT DISTINCT FROM u.latitude
   AND a.longitude IS NOT DISTINCT FROM u.longitude
), medians AS (
  SELECT median(temperature) AS mt, median(humidity) AS mh, median(wind_speed) AS mw FROM joined
), filled AS (
  SELECT snapshot_id, name, latitude, longitude, co, no, no2, o3, so2, pm2_5, pm10, nh3,
    coalesce(temperature, mt) AS temperature, coalesce(humidity, mh) AS humidity, coalesce(wind_speed, mw) AS wind_speed,
    coalesce(roads_count, 0) AS roads_count, coalesce(industrial_count, 0) AS industrial_count,
    coalesce(agriculture_count, 0) AS agriculture_count, coalesce(dumps_count, 0) AS dumps_count,
    timestamp
  FROM joined, medians
), complete AS (
  SELECT * FROM filled
  WHERE snapshot_id IS NOT NULL AND name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND co IS NOT NULL AND no IS NOT NULL AND no2 IS NOT NULL AND o3 IS NOT NULL AND so2 IS NOT NULL AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND nh3 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND timestamp IS NOT NULL
), readings AS (
  SELECT min(snapshot_id) AS snapshot_id, name, latitude, longitude, co, no, no2, o3, so2, pm2_5, pm10, nh3,
    temperature, humidity, wind_speed, roads_count, industrial_count, agriculture_count, dumps_count, timestamp,
    CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
    CAST(month(timestamp) AS INTEGER) AS month
  FROM complete
  GROUP BY ALL
), ranges AS (
  SELECT CAST(min(hour) AS DOUBLE) AS hour_lo, CAST(max(hour) AS DOUBLE) AS hour_hi, CAST(min(day_of_week) AS DOUBLE) AS day_of_week_lo, CAST(max(day_of_week) AS DOUBLE) AS day_of_week_hi, CAST(min(month) AS DOUBLE) AS month_lo, CAST(max(month) AS DOUBLE) AS month_hi, CAST(min(temperature) AS DOUBLE) AS temperature_lo, CAST(max(temperature) AS DOUBLE) AS temperature_hi, CAST(min(humidity) AS DOUBLE) AS humidity_lo, CAST(max(humidity) AS DOUBLE) AS humidity_hi, CAST(min(wind_speed) AS DOUBLE) AS wind_speed_lo, CAST(max(wind_speed) AS DOUBLE) AS wind_speed_hi, CAST(min(roads_count) AS DOUBLE) AS roads_count_lo, CAST(max(roads_count) AS DOUBLE) AS roads_count_hi, CAST(min(industrial_count) AS DOUBLE) AS industrial_count_lo, CAST(max(industrial_count) AS DOUBLE) AS industrial_count_hi, CAST(min(agriculture_count) AS DOUBLE) AS agriculture_count_lo, CAST(max(agriculture_count) AS DOUBLE) AS agriculture_count_hi, CAST(min(dumps_count) AS DOUBLE) AS dumps_count_lo, CAST(max(dumps_count) AS DOUBLE) AS dumps_count_hi, CAST(min(co) AS DOUBLE) AS co_lo, CAST(max(co) AS DOUBLE) AS co_hi, CAST(min(nh3) AS DOUBLE) AS nh3_lo, CAST(max(nh3) AS DOUBLE) AS nh3_hi, CAST(min(no) AS DOUBLE) AS no_lo, CAST(max(no) AS DOUBLE) AS no_hi, CAST(min(no2) AS DOUBLE) AS no2_lo, CAST(max(no2) AS DOUBLE) AS no2_hi, CAST(min(o3) AS DOUBLE) AS o3_lo, CAST(max(o3) AS DOUBLE) AS o3_hi, CAST(min(pm10) AS DOUBLE) AS pm10_lo, CAST(max(pm10) AS DOUBLE) AS pm10_hi, CAST(min(pm2_5) AS DOUBLE) AS pm2_5_lo, CAST(max(pm2_5) AS DOUBLE) AS pm2_5_hi, CAST(min(so2) AS DOUBLE) AS so2_lo, CAST(max(so2) AS DOUBLE) AS so2_hi
  FROM readings
), scaled AS (
  SELECT r.*, CASE WHEN so2_hi = so2_lo THEN 0.0 ELSE (so2 - so2_lo) / (so2_hi - so2_lo) END AS s_so2, CASE WHEN no2_hi = no2_lo THEN 0.0 ELSE (no2 - no2_lo) / (no2_hi - no2_lo) END AS s_no2, CASE WHEN pm2_5_hi = pm2_5_lo THEN 0.0 ELSE (pm2_5 - pm2_5_lo) / (pm2_5_hi - pm2_5_lo) END AS s_pm2_5, CASE WHEN industrial_count_hi = industrial_count_lo THEN 0.0 ELSE (industrial_count - industrial_count_lo) / (industrial_count_hi - industrial_count_lo) END AS s_industrial_count, CASE WHEN roads_count_hi = roads_count_lo THEN 0.0 ELSE (roads_count - roads_count_lo) / (roads_count_hi - roads_count_lo) END AS s_roads_count, CASE WHEN agriculture_count_hi = agriculture_count_lo THEN 0.0 ELSE (agriculture_count - agriculture_count_lo) / (agriculture_count_hi - agriculture_count_lo) END AS s_agriculture_count
  FROM readings r, ranges
), dashboard AS (
  SELECT snapshot_id, name, latitude, longitude, co, no, no2, o3, so2, pm2_5, pm10, nh3, temperature, humidity, wind_speed,
    roads_count, industrial_count, agriculture_count, dumps_count, timestamp, hour, day_of_week, month,
    CASE
      WHEN s_so2 > 0.6 AND s_industrial_count > 0.5 THEN 'Industrial'
      WHEN s_no2 > 0.6 AND hour IN (7, 8, 9, 10, 17, 18, 19, 20) AND s_roads_count > 0.5 THEN 'Vehicular'
      WHEN s_pm2_5 > 0.5 AND month IN (3, 4, 5, 10, 11) AND s_agriculture_count > 0.5 THEN 'Agricultural Burning'
      WHEN s_pm2_5 < 0.2 AND s_no2 < 0.2 AND s_so2 < 0.2 THEN 'Natural/Low'
      ELSE 'Mixed/Other' END AS pollution_source,
    CAST(timestamp AS DATE) AS date, dayname(timestamp) AS day_name, isodow(timestamp) >= 6 AS weekend,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
         WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
    CASE WHEN pm2_5 IS NULL THEN NULL WHEN pm2_5 <= 12 THEN 'Good' WHEN pm2_5 <= 35.4 THEN 'Moderate'
         WHEN pm2_5 <= 55.4 THEN 'Unhealthy for Sensitive Groups' WHEN pm2_5 <= 150.4 THEN 'Unhealthy'
         WHEN pm2_5 <= 250.4 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS aqi_category
  FROM scaled
)
