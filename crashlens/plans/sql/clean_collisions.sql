SELECT collision_id, crash_date, crash_time, borough, zip_code, latitude, longitude, location, on_street_name, cross_street_name, off_street_name, number_of_persons_injured, number_of_persons_killed, number_of_pedestrians_injured, number_of_pedestrians_killed, number_of_cyclist_injured, number_of_cyclist_killed, number_of_motorist_injured, number_of_motorist_killed, contributing_factor_vehicle_1_clean AS contributing_factor_vehicle_1, contributing_factor_vehicle_2_clean AS contributing_factor_vehicle_2, contributing_factor_vehicle_3_clean AS contributing_factor_vehicle_3, contributing_factor_vehicle_4_clean AS contributing_factor_vehicle_4, contributing_factor_vehicle_5_clean AS contributing_factor_vehicle_5, vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, vehicle_type_code_5, ingested_at, crash_hour, crash_day, crash_month, crash_year, Number_of_involved_Vehicles,
  CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN {'x': longitude, 'y': latitude} END AS geometry,
  zone_id AS index__borough, zone_name AS BoroName, total_injured, total_killed,
  CASE WHEN total_killed > 0 THEN 'Fatal' WHEN total_injured > 0 THEN 'Injury' ELSE 'No Casualty' END AS severity,
  CASE WHEN on_street_name IS NOT NULL AND cross_street_name IS NOT NULL THEN 'intersection'
    WHEN on_street_name IS NOT NULL THEN 'mid_block' ELSE 'off_street' END AS location_type
FROM (
  SELECT p.*, t.zone_id, t.zone_name, CAST(COALESCE(number_of_persons_injured, 0) + COALESCE(number_of_pedestrians_injured, 0) + COALESCE(number_of_cyclist_injured, 0) + COALESCE(number_of_motorist_injured, 0) AS BIGINT) AS total_injured, CAST(COALESCE(number_of_persons_killed, 0) + COALESCE(number_of_pedestrians_killed, 0) + COALESCE(number_of_cyclist_killed, 0) + COALESCE(number_of_motorist_killed, 0) AS BIGINT) AS total_killed
  FROM clean_points p LEFT JOIN (SELECT rid, zone_id, zone_name FROM clean_tests WHERE crossings % 2 = 1 AND NOT touching) t ON p.rid = t.rid)
