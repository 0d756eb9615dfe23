SELECT c.stage, c.column_name,
  CASE c.duck_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
    WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'STRUCT(x DOUBLE, y DOUBLE)' THEN 'struct<x:double,y:double>'
    ELSE lower(c.duck_type) END AS data_type,
  CAST(c.position AS INTEGER) AS position, n.row_count, CAST(n.column_count AS INTEGER) AS column_count
FROM (
  SELECT 'raw' AS stage, 'collision_id' AS column_name, (SELECT typeof(collision_id) FROM raw LIMIT 1) AS duck_type, 1 AS position UNION ALL
  SELECT 'raw' AS stage, 'crash_date' AS column_name, (SELECT typeof(crash_date) FROM raw LIMIT 1) AS duck_type, 2 AS position UNION ALL
  SELECT 'raw' AS stage, 'crash_time' AS column_name, (SELECT typeof(crash_time) FROM raw LIMIT 1) AS duck_type, 3 AS position UNION ALL
  SELECT 'raw' AS stage, 'borough' AS column_name, (SELECT typeof(borough) FROM raw LIMIT 1) AS duck_type, 4 AS position UNION ALL
  SELECT 'raw' AS stage, 'zip_code' AS column_name, (SELECT typeof(zip_code) FROM raw LIMIT 1) AS duck_type, 5 AS position UNION ALL
  SELECT 'raw' AS stage, 'latitude' AS column_name, (SELECT typeof(latitude) FROM raw LIMIT 1) AS duck_type, 6 AS position UNION ALL
  SELECT 'raw' AS stage, 'longitude' AS column_name, (SELECT typeof(longitude) FROM raw LIMIT 1) AS duck_type, 7 AS position UNION ALL
  SELECT 'raw' AS stage, 'location' AS column_name, (SELECT typeof(location) FROM raw LIMIT 1) AS duck_type, 8 AS position UNION ALL
  SELECT 'raw' AS stage, 'on_street_name' AS column_name, (SELECT typeof(on_street_name) FROM raw LIMIT 1) AS duck_type, 9 AS position UNION ALL
  SELECT 'raw' AS stage, 'cross_street_name' AS column_name, (SELECT typeof(cross_street_name) FROM raw LIMIT 1) AS duck_type, 10 AS position UNION ALL
  SELECT 'raw' AS stage, 'off_street_name' AS column_name, (SELECT typeof(off_street_name) FROM raw LIMIT 1) AS duck_type, 11 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_persons_injured' AS column_name, (SELECT typeof(number_of_persons_injured) FROM raw LIMIT 1) AS duck_type, 12 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_persons_killed' AS column_name, (SELECT typeof(number_of_persons_killed) FROM raw LIMIT 1) AS duck_type, 13 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_pedestrians_injured' AS column_name, (SELECT typeof(number_of_pedestrians_injured) FROM raw LIMIT 1) AS duck_type, 14 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_pedestrians_killed' AS column_name, (SELECT typeof(number_of_pedestrians_killed) FROM raw LIMIT 1) AS duck_type, 15 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_cyclist_injured' AS column_name, (SELECT typeof(number_of_cyclist_injured) FROM raw LIMIT 1) AS duck_type, 16 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_cyclist_killed' AS column_name, (SELECT typeof(number_of_cyclist_killed) FROM raw LIMIT 1) AS duck_type, 17 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_motorist_injured' AS column_name, (SELECT typeof(number_of_motorist_injured) FROM raw LIMIT 1) AS duck_type, 18 AS position UNION ALL
  SELECT 'raw' AS stage, 'number_of_motorist_killed' AS column_name, (SELECT typeof(number_of_motorist_killed) FROM raw LIMIT 1) AS duck_type, 19 AS position UNION ALL
  SELECT 'raw' AS stage, 'contributing_factor_vehicle_1' AS column_name, (SELECT typeof(contributing_factor_vehicle_1) FROM raw LIMIT 1) AS duck_type, 20 AS position UNION ALL
  SELECT 'raw' AS stage, 'contributing_factor_vehicle_2' AS column_name, (SELECT typeof(contributing_factor_vehicle_2) FROM raw LIMIT 1) AS duck_type, 21 AS position UNION ALL
  SELECT 'raw' AS stage, 'contributing_factor_vehicle_3' AS column_name, (SELECT typeof(contributing_factor_vehicle_3) FROM raw LIMIT 1) AS duck_type, 22 AS position UNION ALL
  SELECT 'raw' AS stage, 'contributing_factor_vehicle_4' AS column_name, (SELECT typeof(contributing_factor_vehicle_4) FROM raw LIMIT 1) AS duck_type, 23 AS position UNION ALL
  SELECT 'raw' AS stage, 'contributing_factor_vehicle_5' AS column_name, (SELECT typeof(contributing_factor_vehicle_5) FROM raw LIMIT 1) AS duck_type, 24 AS position UNION ALL
  SELECT 'raw' AS stage, 'vehicle_type_code_1' AS column_name, (SELECT typeof(vehicle_type_code_1) FROM raw LIMIT 1) AS duck_type, 25 AS position UNION ALL
  SELECT 'raw' AS stage, 'vehicle_type_code_2' AS column_name, (SELECT typeof(vehicle_type_code_2) FROM raw LIMIT 1) AS duck_type, 26 AS position UNION ALL
  SELECT 'raw' AS stage, 'vehicle_type_code_3' AS column_name, (SELECT typeof(vehicle_type_code_3) FROM raw LIMIT 1) AS duck_type, 27 AS position UNION ALL
  SELECT 'raw' AS stage, 'vehicle_type_code_4' AS column_name, (SELECT typeof(vehicle_type_code_4) FROM raw LIMIT 1) AS duck_type, 28 AS position UNION ALL
  SELECT 'raw' AS stage, 'vehicle_type_code_5' AS column_name, (SELECT typeof(vehicle_type_code_5) FROM raw LIMIT 1) AS duck_type, 29 AS position UNION ALL
  SELECT 'raw' AS stage, 'ingested_at' AS column_name, (SELECT typeof(ingested_at) FROM raw LIMIT 1) AS duck_type, 30 AS position UNION ALL
  SELECT 'prepared' AS stage, 'collision_id' AS column_name, (SELECT typeof(collision_id) FROM prepared LIMIT 1) AS duck_type, 1 AS position UNION ALL
  SELECT 'prepared' AS stage, 'crash_date' AS column_name, (SELECT typeof(crash_date) FROM prepared LIMIT 1) AS duck_type, 2 AS position UNION ALL
  SELECT 'prepared' AS stage, 'crash_time' AS column_name, (SELECT typeof(crash_time) FROM prepared LIMIT 1) AS duck_type, 3 AS position UNION ALL
  SELECT 'prepared' AS stage, 'borough' AS column_name, (SELECT typeof(borough) FROM prepared LIMIT 1) AS duck_type, 4 AS position UNION ALL
  SELECT 'prepared' AS stage, 'zip_code' AS column_name, (SELECT typeof(zip_code) FROM prepared LIMIT 1) AS duck_type, 5 AS position UNION ALL
  SELECT 'prepared' AS stage, 'latitude' AS column_name, (SELECT typeof(latitude) FROM prepared LIMIT 1) AS duck_type, 6 AS position UNION ALL
  SELECT 'prepared' AS stage, 'longitude' AS column_name, (SELECT typeof(longitude) FROM prepared LIMIT 1) AS duck_type, 7 AS position UNION ALL
  SELECT 'prepared' AS stage, 'location' AS column_name, (SELECT typeof(location) FROM prepared LIMIT 1) AS duck_type, 8 AS position UNION ALL
  SELECT 'prepared' AS stage, 'on_street_name' AS column_name, (SELECT typeof(on_street_name) FROM prepared LIMIT 1) AS duck_type, 9 AS position UNION ALL
  SELECT 'prepared' AS stage, 'cross_street_name' AS column_name, (SELECT typeof(cross_street_name) FROM prepared LIMIT 1) AS duck_type, 10 AS position UNION ALL
  SELECT 'prepared' AS stage, 'off_street_name' AS column_name, (SELECT typeof(off_street_name) FROM prepared LIMIT 1) AS duck_type, 11 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_persons_injured' AS column_name, (SELECT typeof(number_of_persons_injured) FROM prepared LIMIT 1) AS duck_type, 12 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_persons_killed' AS column_name, (SELECT typeof(number_of_persons_killed) FROM prepared LIMIT 1) AS duck_type, 13 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_pedestrians_injured' AS column_name, (SELECT typeof(number_of_pedestrians_injured) FROM prepared LIMIT 1) AS duck_type, 14 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_pedestrians_killed' AS column_name, (SELECT typeof(number_of_pedestrians_killed) FROM prepared LIMIT 1) AS duck_type, 15 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_cyclist_injured' AS column_name, (SELECT typeof(number_of_cyclist_injured) FROM prepared LIMIT 1) AS duck_type, 16 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_cyclist_killed' AS column_name, (SELECT typeof(number_of_cyclist_killed) FROM prepared LIMIT 1) AS duck_type, 17 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_motorist_injured' AS column_name, (SELECT typeof(number_of_motorist_injured) FROM prepared LIMIT 1) AS duck_type, 18 AS position UNION ALL
  SELECT 'prepared' AS stage, 'number_of_motorist_killed' AS column_name, (SELECT typeof(number_of_motorist_killed) FROM prepared LIMIT 1) AS duck_type, 19 AS position UNION ALL
  SELECT 'prepared' AS stage, 'contributing_factor_vehicle_1' AS column_name, (SELECT typeof(contributing_factor_vehicle_1) FROM prepared LIMIT 1) AS duck_type, 20 AS position UNION ALL
  SELECT 'prepared' AS stage, 'contributing_factor_vehicle_2' AS column_name, (SELECT typeof(contributing_factor_vehicle_2) FROM prepared LIMIT 1) AS duck_type, 21 AS position UNION ALL
  SELECT 'prepared' AS stage, 'contributing_factor_vehicle_3' AS column_name, (SELECT typeof(contributing_factor_vehicle_3) FROM prepared LIMIT 1) AS duck_type, 22 AS position UNION ALL
  SELECT 'prepared' AS stage, 'contributing_factor_vehicle_4' AS column_name, (SELECT typeof(contributing_factor_vehicle_4) FROM prepared LIMIT 1) AS duck_type, 23 AS position UNION ALL
  SELECT 'prepared' AS stage, 'contributing_factor_vehicle_5' AS column_name, (SELECT typeof(contributing_factor_vehicle_5) FROM prepared LIMIT 1) AS duck_type, 24 AS position UNION ALL
  SELECT 'prepared' AS stage, 'vehicle_type_code_1' AS column_name, (SELECT typeof(vehicle_type_code_1) FROM prepared LIMIT 1) AS duck_type, 25 AS position UNION ALL
  SELECT 'prepared' AS stage, 'vehicle_type_code_2' AS column_name, (SELECT typeof(vehicle_type_code_2) FROM prepared LIMIT 1) AS duck_type, 26 AS position UNION ALL
  SELECT 'prepared' AS stage, 'vehicle_type_code_3' AS column_name, (SELECT typeof(vehicle_type_code_3) FROM prepared LIMIT 1) AS duck_type, 27 AS position UNION ALL
  SELECT 'prepared' AS stage, 'vehicle_type_code_4' AS column_name, (SELECT typeof(vehicle_type_code_4) FROM prepared LIMIT 1) AS duck_type, 28 AS position UNION ALL
  SELECT 'prepared' AS stage, 'vehicle_type_code_5' AS column_name, (SELECT typeof(vehicle_type_code_5) FROM prepared LIMIT 1) AS duck_type, 29 AS position UNION ALL
  SELECT 'prepared' AS stage, 'ingested_at' AS column_name, (SELECT typeof(ingested_at) FROM prepared LIMIT 1) AS duck_type, 30 AS position UNION ALL
  SELECT 'prepared' AS stage, 'crash_hour' AS column_name, (SELECT typeof(crash_hour) FROM prepared LIMIT 1) AS duck_type, 31 AS position UNION ALL
  SELECT 'prepared' AS stage, 'crash_day' AS column_name, (SELECT typeof(crash_day) FROM prepared LIMIT 1) AS duck_type, 32 AS position UNION ALL
  SELECT 'prepared' AS stage, 'crash_month' AS column_name, (SELECT typeof(crash_month) FROM prepared LIMIT 1) AS duck_type, 33 AS position UNION ALL
  SELECT 'prepared' AS stage, 'crash_year' AS column_name, (SELECT typeof(crash_year) FROM prepared LIMIT 1) AS duck_type, 34 AS position UNION ALL
  SELECT 'joined' AS stage, 'collision_id' AS column_name, (SELECT typeof(collision_id) FROM joined LIMIT 1) AS duck_type, 1 AS position UNION ALL
  SELECT 'joined' AS stage, 'crash_date' AS column_name, (SELECT typeof(crash_date) FROM joined LIMIT 1) AS duck_type, 2 AS position UNION ALL
  SELECT 'joined' AS stage, 'crash_time' AS column_name, (SELECT typeof(crash_time) FROM joined LIMIT 1) AS duck_type, 3 AS position UNION ALL
  SELECT 'joined' AS stage, 'borough' AS column_name, (SELECT typeof(borough) FROM joined LIMIT 1) AS duck_type, 4 AS position UNION ALL
  SELECT 'joined' AS stage, 'zip_code' AS column_name, (SELECT typeof(zip_code) FROM joined LIMIT 1) AS duck_type, 5 AS position UNION ALL
  SELECT 'joined' AS stage, 'latitude' AS column_name, (SELECT typeof(latitude) FROM joined LIMIT 1) AS duck_type, 6 AS position UNION ALL
  SELECT 'joined' AS stage, 'longitude' AS column_name, (SELECT typeof(longitude) FROM joined LIMIT 1) AS duck_type, 7 AS position UNION ALL
  SELECT 'joined' AS stage, 'location' AS column_name, (SELECT typeof(location) FROM joined LIMIT 1) AS duck_type, 8 AS position UNION ALL
  SELECT 'joined' AS stage, 'on_street_name' AS column_name, (SELECT typeof(on_street_name) FROM joined LIMIT 1) AS duck_type, 9 AS position UNION ALL
  SELECT 'joined' AS stage, 'cross_street_name' AS column_name, (SELECT typeof(cross_street_name) FROM joined LIMIT 1) AS duck_type, 10 AS position UNION ALL
  SELECT 'joined' AS stage, 'off_street_name' AS column_name, (SELECT typeof(off_street_name) FROM joined LIMIT 1) AS duck_type, 11 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_persons_injured' AS column_name, (SELECT typeof(number_of_persons_injured) FROM joined LIMIT 1) AS duck_type, 12 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_persons_killed' AS column_name, (SELECT typeof(number_of_persons_killed) FROM joined LIMIT 1) AS duck_type, 13 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_pedestrians_injured' AS column_name, (SELECT typeof(number_of_pedestrians_injured) FROM joined LIMIT 1) AS duck_type, 14 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_pedestrians_killed' AS column_name, (SELECT typeof(number_of_pedestrians_killed) FROM joined LIMIT 1) AS duck_type, 15 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_cyclist_injured' AS column_name, (SELECT typeof(number_of_cyclist_injured) FROM joined LIMIT 1) AS duck_type, 16 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_cyclist_killed' AS column_name, (SELECT typeof(number_of_cyclist_killed) FROM joined LIMIT 1) AS duck_type, 17 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_motorist_injured' AS column_name, (SELECT typeof(number_of_motorist_injured) FROM joined LIMIT 1) AS duck_type, 18 AS position UNION ALL
  SELECT 'joined' AS stage, 'number_of_motorist_killed' AS column_name, (SELECT typeof(number_of_motorist_killed) FROM joined LIMIT 1) AS duck_type, 19 AS position UNION ALL
  SELECT 'joined' AS stage, 'contributing_factor_vehicle_1' AS column_name, (SELECT typeof(contributing_factor_vehicle_1) FROM joined LIMIT 1) AS duck_type, 20 AS position UNION ALL
  SELECT 'joined' AS stage, 'contributing_factor_vehicle_2' AS column_name, (SELECT typeof(contributing_factor_vehicle_2) FROM joined LIMIT 1) AS duck_type, 21 AS position UNION ALL
  SELECT 'joined' AS stage, 'contributing_factor_vehicle_3' AS column_name, (SELECT typeof(contributing_factor_vehicle_3) FROM joined LIMIT 1) AS duck_type, 22 AS position UNION ALL
  SELECT 'joined' AS stage, 'contributing_factor_vehicle_4' AS column_name, (SELECT typeof(contributing_factor_vehicle_4) FROM joined LIMIT 1) AS duck_type, 23 AS position UNION ALL
  SELECT 'joined' AS stage, 'contributing_factor_vehicle_5' AS column_name, (SELECT typeof(contributing_factor_vehicle_5) FROM joined LIMIT 1) AS duck_type, 24 AS position UNION ALL
  SELECT 'joined' AS stage, 'vehicle_type_code_1' AS column_name, (SELECT typeof(vehicle_type_code_1) FROM joined LIMIT 1) AS duck_type, 25 AS position UNION ALL
  SELECT 'joined' AS stage, 'vehicle_type_code_2' AS column_name, (SELECT typeof(vehicle_type_code_2) FROM joined LIMIT 1) AS duck_type, 26 AS position UNION ALL
  SELECT 'joined' AS stage, 'vehicle_type_code_3' AS column_name, (SELECT typeof(vehicle_type_code_3) FROM joined LIMIT 1) AS duck_type, 27 AS position UNION ALL
  SELECT 'joined' AS stage, 'vehicle_type_code_4' AS column_name, (SELECT typeof(vehicle_type_code_4) FROM joined LIMIT 1) AS duck_type, 28 AS position UNION ALL
  SELECT 'joined' AS stage, 'vehicle_type_code_5' AS column_name, (SELECT typeof(vehicle_type_code_5) FROM joined LIMIT 1) AS duck_type, 29 AS position UNION ALL
  SELECT 'joined' AS stage, 'ingested_at' AS column_name, (SELECT typeof(ingested_at) FROM joined LIMIT 1) AS duck_type, 30 AS position UNION ALL
  SELECT 'joined' AS stage, 'crash_hour' AS column_name, (SELECT typeof(crash_hour) FROM joined LIMIT 1) AS duck_type, 31 AS position UNION ALL
  SELECT 'joined' AS stage, 'crash_day' AS column_name, (SELECT typeof(crash_day) FROM joined LIMIT 1) AS duck_type, 32 AS position UNION ALL
  SELECT 'joined' AS stage, 'crash_month' AS column_name, (SELECT typeof(crash_month) FROM joined LIMIT 1) AS duck_type, 33 AS position UNION ALL
  SELECT 'joined' AS stage, 'crash_year' AS column_name, (SELECT typeof(crash_year) FROM joined LIMIT 1) AS duck_type, 34 AS position UNION ALL
  SELECT 'joined' AS stage, 'holiday_date' AS column_name, (SELECT typeof(holiday_date) FROM joined LIMIT 1) AS duck_type, 35 AS position UNION ALL
  SELECT 'joined' AS stage, 'holiday_name' AS column_name, (SELECT typeof(holiday_name) FROM joined LIMIT 1) AS duck_type, 36 AS position UNION ALL
  SELECT 'joined' AS stage, 'is_public_holiday' AS column_name, (SELECT typeof(is_public_holiday) FROM joined LIMIT 1) AS duck_type, 37 AS position UNION ALL
  SELECT 'final' AS stage, 'collision_id' AS column_name, (SELECT typeof(collision_id) FROM final LIMIT 1) AS duck_type, 1 AS position UNION ALL
  SELECT 'final' AS stage, 'crash_date' AS column_name, (SELECT typeof(crash_date) FROM final LIMIT 1) AS duck_type, 2 AS position UNION ALL
  SELECT 'final' AS stage, 'crash_time' AS column_name, (SELECT typeof(crash_time) FROM final LIMIT 1) AS duck_type, 3 AS position UNION ALL
  SELECT 'final' AS stage, 'zip_code' AS column_name, (SELECT typeof(zip_code) FROM final LIMIT 1) AS duck_type, 4 AS position UNION ALL
  SELECT 'final' AS stage, 'latitude' AS column_name, (SELECT typeof(latitude) FROM final LIMIT 1) AS duck_type, 5 AS position UNION ALL
  SELECT 'final' AS stage, 'longitude' AS column_name, (SELECT typeof(longitude) FROM final LIMIT 1) AS duck_type, 6 AS position UNION ALL
  SELECT 'final' AS stage, 'location' AS column_name, (SELECT typeof(location) FROM final LIMIT 1) AS duck_type, 7 AS position UNION ALL
  SELECT 'final' AS stage, 'on_street_name' AS column_name, (SELECT typeof(on_street_name) FROM final LIMIT 1) AS duck_type, 8 AS position UNION ALL
  SELECT 'final' AS stage, 'cross_street_name' AS column_name, (SELECT typeof(cross_street_name) FROM final LIMIT 1) AS duck_type, 9 AS position UNION ALL
  SELECT 'final' AS stage, 'off_street_name' AS column_name, (SELECT typeof(off_street_name) FROM final LIMIT 1) AS duck_type, 10 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_persons_injured' AS column_name, (SELECT typeof(number_of_persons_injured) FROM final LIMIT 1) AS duck_type, 11 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_persons_killed' AS column_name, (SELECT typeof(number_of_persons_killed) FROM final LIMIT 1) AS duck_type, 12 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_pedestrians_injured' AS column_name, (SELECT typeof(number_of_pedestrians_injured) FROM final LIMIT 1) AS duck_type, 13 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_pedestrians_killed' AS column_name, (SELECT typeof(number_of_pedestrians_killed) FROM final LIMIT 1) AS duck_type, 14 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_cyclist_injured' AS column_name, (SELECT typeof(number_of_cyclist_injured) FROM final LIMIT 1) AS duck_type, 15 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_cyclist_killed' AS column_name, (SELECT typeof(number_of_cyclist_killed) FROM final LIMIT 1) AS duck_type, 16 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_motorist_injured' AS column_name, (SELECT typeof(number_of_motorist_injured) FROM final LIMIT 1) AS duck_type, 17 AS position UNION ALL
  SELECT 'final' AS stage, 'number_of_motorist_killed' AS column_name, (SELECT typeof(number_of_motorist_killed) FROM final LIMIT 1) AS duck_type, 18 AS position UNION ALL
  SELECT 'final' AS stage, 'contributing_factor_vehicle_1' AS column_name, (SELECT typeof(contributing_factor_vehicle_1) FROM final LIMIT 1) AS duck_type, 19 AS position UNION ALL
  SELECT 'final' AS stage, 'contributing_factor_vehicle_2' AS column_name, (SELECT typeof(contributing_factor_vehicle_2) FROM final LIMIT 1) AS duck_type, 20 AS position UNION ALL
  SELECT 'final' AS stage, 'contributing_factor_vehicle_3' AS column_name, (SELECT typeof(contributing_factor_vehicle_3) FROM final LIMIT 1) AS duck_type, 21 AS position UNION ALL
  SELECT 'final' AS stage, 'contributing_factor_vehicle_4' AS column_name, (SELECT typeof(contributing_factor_vehicle_4) FROM final LIMIT 1) AS duck_type, 22 AS position UNION ALL
  SELECT 'final' AS stage, 'contributing_factor_vehicle_5' AS column_name, (SELECT typeof(contributing_factor_vehicle_5) FROM final LIMIT 1) AS duck_type, 23 AS position UNION ALL
  SELECT 'final' AS stage, 'vehicle_type_code_1' AS column_name, (SELECT typeof(vehicle_type_code_1) FROM final LIMIT 1) AS duck_type, 24 AS position UNION ALL
  SELECT 'final' AS stage, 'vehicle_type_code_2' AS column_name, (SELECT typeof(vehicle_type_code_2) FROM final LIMIT 1) AS duck_type, 25 AS position UNION ALL
  SELECT 'final' AS stage, 'vehicle_type_code_3' AS column_name, (SELECT typeof(vehicle_type_code_3) FROM final LIMIT 1) AS duck_type, 26 AS position UNION ALL
  SELECT 'final' AS stage, 'vehicle_type_code_4' AS column_name, (SELECT typeof(vehicle_type_code_4) FROM final LIMIT 1) AS duck_type, 27 AS position UNION ALL
  SELECT 'final' AS stage, 'vehicle_type_code_5' AS column_name, (SELECT typeof(vehicle_type_code_5) FROM final LIMIT 1) AS duck_type, 28 AS position UNION ALL
  SELECT 'final' AS stage, 'ingested_at' AS column_name, (SELECT typeof(ingested_at) FROM final LIMIT 1) AS duck_type, 29 AS position UNION ALL
  SELECT 'final' AS stage, 'crash_hour' AS column_name, (SELECT typeof(crash_hour) FROM final LIMIT 1) AS duck_type, 30 AS position UNION ALL
  SELECT 'final' AS stage, 'crash_day' AS column_name, (SELECT typeof(crash_day) FROM final LIMIT 1) AS duck_type, 31 AS position UNION ALL
  SELECT 'final' AS stage, 'crash_month' AS column_name, (SELECT typeof(crash_month) FROM final LIMIT 1) AS duck_type, 32 AS position UNION ALL
  SELECT 'final' AS stage, 'crash_year' AS column_name, (SELECT typeof(crash_year) FROM final LIMIT 1) AS duck_type, 33 AS position UNION ALL
  SELECT 'final' AS stage, 'holiday_name' AS column_name, (SELECT typeof(holiday_name) FROM final LIMIT 1) AS duck_type, 34 AS position UNION ALL
  SELECT 'final' AS stage, 'is_public_holiday' AS column_name, (SELECT typeof(is_public_holiday) FROM final LIMIT 1) AS duck_type, 35 AS position UNION ALL
  SELECT 'final' AS stage, 'Number_of_involved_Vehicles' AS column_name, (SELECT typeof(Number_of_involved_Vehicles) FROM final LIMIT 1) AS duck_type, 36 AS position UNION ALL
  SELECT 'final' AS stage, 'geometry' AS column_name, (SELECT typeof(geometry) FROM final LIMIT 1) AS duck_type, 37 AS position UNION ALL
  SELECT 'final' AS stage, 'BoroName' AS column_name, (SELECT typeof(BoroName) FROM final LIMIT 1) AS duck_type, 38 AS position UNION ALL
  SELECT 'final' AS stage, 'total_injured' AS column_name, (SELECT typeof(total_injured) FROM final LIMIT 1) AS duck_type, 39 AS position UNION ALL
  SELECT 'final' AS stage, 'total_killed' AS column_name, (SELECT typeof(total_killed) FROM final LIMIT 1) AS duck_type, 40 AS position UNION ALL
  SELECT 'final' AS stage, 'severity' AS column_name, (SELECT typeof(severity) FROM final LIMIT 1) AS duck_type, 41 AS position UNION ALL
  SELECT 'final' AS stage, 'location_type' AS column_name, (SELECT typeof(location_type) FROM final LIMIT 1) AS duck_type, 42 AS position) c
JOIN (
  SELECT 'raw' AS stage, count(*) AS row_count, 30 AS column_count FROM raw UNION ALL
  SELECT 'prepared' AS stage, count(*) AS row_count, 34 AS column_count FROM prepared UNION ALL
  SELECT 'joined' AS stage, count(*) AS row_count, 37 AS column_count FROM joined UNION ALL
  SELECT 'final' AS stage, count(*) AS row_count, 42 AS column_count FROM final) n ON c.stage = n.stage
