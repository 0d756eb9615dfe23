SELECT names[a + 1] AS col_a, names[b + 1] AS col_b,
  CASE WHEN a = b THEN CASE WHEN va > 0 THEN 1.0 END
       WHEN va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, (n * s_ab - s_a * s_b) / sqrt(va * vb))) END AS r
FROM (
  SELECT g.a, g.b, ['collision_id', 'crash_date', 'crash_time', 'borough', 'zip_code', 'latitude', 'longitude', 'location', 'on_street_name', 'cross_street_name', 'off_street_name', 'number_of_persons_injured', 'number_of_persons_killed', 'number_of_pedestrians_injured', 'number_of_pedestrians_killed', 'number_of_cyclist_injured', 'number_of_cyclist_killed', 'number_of_motorist_injured', 'number_of_motorist_killed', 'contributing_factor_vehicle_1', 'contributing_factor_vehicle_2', 'contributing_factor_vehicle_3', 'contributing_factor_vehicle_4', 'contributing_factor_vehicle_5', 'vehicle_type_code_1', 'vehicle_type_code_2', 'vehicle_type_code_3', 'vehicle_type_code_4', 'vehicle_type_code_5', 'ingested_at'] AS names, t.n,
    CAST(COALESCE(pa.s, 0) AS DOUBLE) AS s_a, CAST(COALESCE(pb.s, 0) AS DOUBLE) AS s_b,
    CAST(COALESCE(p.s, 0) AS DOUBLE) AS s_ab,
    t.n * CAST(COALESCE(pa.s, 0) AS DOUBLE) - CAST(COALESCE(pa.s, 0) AS DOUBLE) * CAST(COALESCE(pa.s, 0) AS DOUBLE) AS va,
    t.n * CAST(COALESCE(pb.s, 0) AS DOUBLE) - CAST(COALESCE(pb.s, 0) AS DOUBLE) * CAST(COALESCE(pb.s, 0) AS DOUBLE) AS vb
  FROM (SELECT x AS a, unnest(range(0, 30)) AS b FROM (SELECT unnest(range(0, 30)) AS x)) g
  CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS n FROM raw) t
  LEFT JOIN (SELECT a, b, count(*) AS s FROM (
               SELECT a, unnest(idx) AS b FROM (SELECT unnest(idx) AS a, idx FROM (
                 SELECT list_filter([
    CASE WHEN collision_id IS NULL THEN 0 END,
    CASE WHEN crash_date IS NULL THEN 1 END,
    CASE WHEN crash_time IS NULL THEN 2 END,
    CASE WHEN borough IS NULL THEN 3 END,
    CASE WHEN zip_code IS NULL THEN 4 END,
    CASE WHEN latitude IS NULL THEN 5 END,
    CASE WHEN longitude IS NULL THEN 6 END,
    CASE WHEN location IS NULL THEN 7 END,
    CASE WHEN on_street_name IS NULL THEN 8 END,
    CASE WHEN cross_street_name IS NULL THEN 9 END,
    CASE WHEN off_street_name IS NULL THEN 10 END,
    CASE WHEN number_of_persons_injured IS NULL THEN 11 END,
    CASE WHEN number_of_persons_killed IS NULL THEN 12 END,
    CASE WHEN number_of_pedestrians_injured IS NULL THEN 13 END,
    CASE WHEN number_of_pedestrians_killed IS NULL THEN 14 END,
    CASE WHEN number_of_cyclist_injured IS NULL THEN 15 END,
    CASE WHEN number_of_cyclist_killed IS NULL THEN 16 END,
    CASE WHEN number_of_motorist_injured IS NULL THEN 17 END,
    CASE WHEN number_of_motorist_killed IS NULL THEN 18 END,
    CASE WHEN contributing_factor_vehicle_1 IS NULL THEN 19 END,
    CASE WHEN contributing_factor_vehicle_2 IS NULL THEN 20 END,
    CASE WHEN contributing_factor_vehicle_3 IS NULL THEN 21 END,
    CASE WHEN contributing_factor_vehicle_4 IS NULL THEN 22 END,
    CASE WHEN contributing_factor_vehicle_5 IS NULL THEN 23 END,
    CASE WHEN vehicle_type_code_1 IS NULL THEN 24 END,
    CASE WHEN vehicle_type_code_2 IS NULL THEN 25 END,
    CASE WHEN vehicle_type_code_3 IS NULL THEN 26 END,
    CASE WHEN vehicle_type_code_4 IS NULL THEN 27 END,
    CASE WHEN vehicle_type_code_5 IS NULL THEN 28 END,
    CASE WHEN ingested_at IS NULL THEN 29 END], lambda x: x IS NOT NULL) AS idx FROM raw)))
             GROUP BY a, b) p ON p.a = g.a AND p.b = g.b
  LEFT JOIN (SELECT a, count(*) AS s FROM (SELECT unnest(list_filter([
    CASE WHEN collision_id IS NULL THEN 0 END,
    CASE WHEN crash_date IS NULL THEN 1 END,
    CASE WHEN crash_time IS NULL THEN 2 END,
    CASE WHEN borough IS NULL THEN 3 END,
    CASE WHEN zip_code IS NULL THEN 4 END,
    CASE WHEN latitude IS NULL THEN 5 END,
    CASE WHEN longitude IS NULL THEN 6 END,
    CASE WHEN location IS NULL THEN 7 END,
    CASE WHEN on_street_name IS NULL THEN 8 END,
    CASE WHEN cross_street_name IS NULL THEN 9 END,
    CASE WHEN off_street_name IS NULL THEN 10 END,
    CASE WHEN number_of_persons_injured IS NULL THEN 11 END,
    CASE WHEN number_of_persons_killed IS NULL THEN 12 END,
    CASE WHEN number_of_pedestrians_injured IS NULL THEN 13 END,
    CASE WHEN number_of_pedestrians_killed IS NULL THEN 14 END,
    CASE WHEN number_of_cyclist_injured IS NULL THEN 15 END,
    CASE WHEN number_of_cyclist_killed IS NULL THEN 16 END,
    CASE WHEN number_of_motorist_injured IS NULL THEN 17 END,
    CASE WHEN number_of_motorist_killed IS NULL THEN 18 END,
    CASE WHEN contributing_factor_vehicle_1 IS NULL THEN 19 END,
    CASE WHEN contributing_factor_vehicle_2 IS NULL THEN 20 END,
    CASE WHEN contributing_factor_vehicle_3 IS NULL THEN 21 END,
    CASE WHEN contributing_factor_vehicle_4 IS NULL THEN 22 END,
    CASE WHEN contributing_factor_vehicle_5 IS NULL THEN 23 END,
    CASE WHEN vehicle_type_code_1 IS NULL THEN 24 END,
    CASE WHEN vehicle_type_code_2 IS NULL THEN 25 END,
    CASE WHEN vehicle_type_code_3 IS NULL THEN 26 END,
    CASE WHEN vehicle_type_code_4 IS NULL THEN 27 END,
    CASE WHEN vehicle_type_code_5 IS NULL THEN 28 END,
    CASE WHEN ingested_at IS NULL THEN 29 END], lambda x: x IS NOT NULL)) AS a FROM raw) GROUP BY a) pa ON pa.a = g.a
  LEFT JOIN (SELECT a, count(*) AS s FROM (SELECT unnest(list_filter([
    CASE WHEN collision_id IS NULL THEN 0 END,
    CASE WHEN crash_date IS NULL THEN 1 END,
    CASE WHEN crash_time IS NULL THEN 2 END,
    CASE WHEN borough IS NULL THEN 3 END,
    CASE WHEN zip_code IS NULL THEN 4 END,
    CASE WHEN latitude IS NULL THEN 5 END,
    CASE WHEN longitude IS NULL THEN 6 END,
    CASE WHEN location IS NULL THEN 7 END,
    CASE WHEN on_street_name IS NULL THEN 8 END,
    CASE WHEN cross_street_name IS NULL THEN 9 END,
    CASE WHEN off_street_name IS NULL THEN 10 END,
    CASE WHEN number_of_persons_injured IS NULL THEN 11 END,
    CASE WHEN number_of_persons_killed IS NULL THEN 12 END,
    CASE WHEN number_of_pedestrians_injured IS NULL THEN 13 END,
    CASE WHEN number_of_pedestrians_killed IS NULL THEN 14 END,
    CASE WHEN number_of_cyclist_injured IS NULL THEN 15 END,
    CASE WHEN number_of_cyclist_killed IS NULL THEN 16 END,
    CASE WHEN number_of_motorist_injured IS NULL THEN 17 END,
    CASE WHEN number_of_motorist_killed IS NULL THEN 18 END,
    CASE WHEN contributing_factor_vehicle_1 IS NULL THEN 19 END,
    CASE WHEN contributing_factor_vehicle_2 IS NULL THEN 20 END,
    CASE WHEN contributing_factor_vehicle_3 IS NULL THEN 21 END,
    CASE WHEN contributing_factor_vehicle_4 IS NULL THEN 22 END,
    CASE WHEN contributing_factor_vehicle_5 IS NULL THEN 23 END,
    CASE WHEN vehicle_type_code_1 IS NULL THEN 24 END,
    CASE WHEN vehicle_type_code_2 IS NULL THEN 25 END,
    CASE WHEN vehicle_type_code_3 IS NULL THEN 26 END,
    CASE WHEN vehicle_type_code_4 IS NULL THEN 27 END,
    CASE WHEN vehicle_type_code_5 IS NULL THEN 28 END,
    CASE WHEN ingested_at IS NULL THEN 29 END], lambda x: x IS NOT NULL)) AS a FROM raw) GROUP BY a) pb ON pb.a = g.b)
