SELECT collision_id, count(*) AS landings, count(DISTINCT ingested_at) AS versions,
  min(ingested_at) AS first_landed, max(ingested_at) AS last_landed,
  count(DISTINCT {'crash_date': crash_date, 'crash_time': crash_time, 'borough': borough, 'zip_code': zip_code, 'latitude': latitude, 'longitude': longitude, 'location': location, 'on_street_name': on_street_name, 'cross_street_name': cross_street_name, 'off_street_name': off_street_name, 'number_of_persons_injured': number_of_persons_injured, 'number_of_persons_killed': number_of_persons_killed, 'number_of_pedestrians_injured': number_of_pedestrians_injured, 'number_of_pedestrians_killed': number_of_pedestrians_killed, 'number_of_cyclist_injured': number_of_cyclist_injured, 'number_of_cyclist_killed': number_of_cyclist_killed, 'number_of_motorist_injured': number_of_motorist_injured, 'number_of_motorist_killed': number_of_motorist_killed, 'contributing_factor_vehicle_1': contributing_factor_vehicle_1, 'contributing_factor_vehicle_2': contributing_factor_vehicle_2, 'contributing_factor_vehicle_3': contributing_factor_vehicle_3, 'contributing_factor_vehicle_4': contributing_factor_vehicle_4, 'contributing_factor_vehicle_5': contributing_factor_vehicle_5, 'vehicle_type_code_1': vehicle_type_code_1, 'vehicle_type_code_2': vehicle_type_code_2, 'vehicle_type_code_3': vehicle_type_code_3, 'vehicle_type_code_4': vehicle_type_code_4, 'vehicle_type_code_5': vehicle_type_code_5}) > 1 AS changed
FROM raw GROUP BY collision_id HAVING count(*) > 1
