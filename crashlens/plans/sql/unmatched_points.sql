SELECT reason, count(*) AS collisions, count(DISTINCT collision_id) AS distinct_ids
FROM (
  SELECT p.collision_id,
    CASE WHEN p.longitude IS NULL OR p.latitude IS NULL THEN 'no_coordinates'
      WHEN p.longitude = 0 AND p.latitude = 0 THEN 'zero_fix' ELSE 'outside_zones' END AS reason
  FROM all_points p LEFT JOIN (SELECT rid, zone_id, zone_name FROM all_tests WHERE crossings % 2 = 1 AND NOT touching) t ON p.rid = t.rid
  WHERE t.rid IS NULL)
GROUP BY reason
