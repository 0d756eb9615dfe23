SELECT p.collision_id, p.ingested_at, p.longitude, p.latitude, t.zone_id, t.zone_name
FROM all_points p LEFT JOIN (SELECT rid, zone_id, zone_name FROM all_tests WHERE crossings % 2 = 1 AND NOT touching) t ON p.rid = t.rid
