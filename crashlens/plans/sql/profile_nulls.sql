SELECT stage, column_name, null_pct,
  CAST(row_number() OVER (PARTITION BY stage ORDER BY null_pct DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM (
  SELECT 'raw' AS stage, column_name,
    CASE WHEN t.n > 0 THEN CAST(nulls AS DOUBLE) * CAST(100.0 AS DOUBLE) / t.n END AS null_pct
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE collision_id IS NULL) AS "collision_id", count(*) FILTER (WHERE crash_date IS NULL) AS "crash_date", count(*) FILTER (WHERE crash_time IS NULL) AS "crash_time", count(*) FILTER (WHERE borough IS NULL) AS "borough", count(*) FILTER (WHERE zip_code IS NULL) AS "zip_code", count(*) FILTER (WHERE latitude IS NULL) AS "latitude", count(*) FILTER (WHERE longitude IS NULL) AS "longitude", count(*) FILTER (WHERE location IS NULL) AS "location", count(*) FILTER (WHERE on_street_name IS NULL) AS "on_street_name", count(*) FILTER (WHERE cross_street_name IS NULL) AS "cross_street_name", count(*) FILTER (WHERE off_street_name IS NULL) AS "off_street_name", count(*) FILTER (WHERE number_of_persons_injured IS NULL) AS "number_of_persons_injured", count(*) FILTER (WHERE number_of_persons_killed IS NULL) AS "number_of_persons_killed", count(*) FILTER (WHERE number_of_pedestrians_injured IS NULL) AS "number_of_pedestrians_injured", count(*) FILTER (WHERE number_of_pedestrians_killed IS NULL) AS "number_of_pedestrians_killed", count(*) FILTER (WHERE number_of_cyclist_injured IS NULL) AS "number_of_cyclist_injured", count(*) FILTER (WHERE number_of_cyclist_killed IS NULL) AS "number_of_cyclist_killed", count(*) FILTER (WHERE number_of_motorist_injured IS NULL) AS "number_of_motorist_injured", count(*) FILTER (WHERE number_of_motorist_killed IS NULL) AS "number_of_motorist_killed", count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL) AS "contributing_factor_vehicle_1", count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL) AS "contributing_factor_vehicle_2", count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL) AS "contributing_factor_vehicle_3", count(*) FILTER (WHERE contributing_factor_vehicle_4 IS NULL) AS "contributing_factor_vehicle_4", count(*) FILTER (WHERE contributing_factor_vehicle_5 IS NULL) AS "contributing_factor_vehicle_5", count(*) FILTER (WHERE vehicle_type_code_1 IS NULL) AS "vehicle_type_code_1", count(*) FILTER (WHERE vehicle_type_code_2 IS NULL) AS "vehicle_type_code_2", count(*) FILTER (WHERE vehicle_type_code_3 IS NULL) AS "vehicle_type_code_3", count(*) FILTER (WHERE vehicle_type_code_4 IS NULL) AS "vehicle_type_code_4", count(*) FILTER (WHERE vehicle_type_code_5 IS NULL) AS "vehicle_type_code_5", count(*) FILTER (WHERE ingested_at IS NULL) AS "ingested_at" FROM raw) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
  CROSS JOIN (SELECT count(*) AS n FROM raw) t
  UNION ALL
  SELECT 'prepared' AS stage, column_name,
    CASE WHEN t.n > 0 THEN CAST(nulls AS DOUBLE) * CAST(100.0 AS DOUBLE) / t.n END AS null_pct
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE collision_id IS NULL) AS "collision_id", count(*) FILTER (WHERE crash_date IS NULL) AS "crash_date", count(*) FILTER (WHERE crash_time IS NULL) AS "crash_time", count(*) FILTER (WHERE borough IS NULL) AS "borough", count(*) FILTER (WHERE zip_code IS NULL) AS "zip_code", count(*) FILTER (WHERE latitude IS NULL) AS "latitude", count(*) FILTER (WHERE longitude IS NULL) AS "longitude", count(*) FILTER (WHERE location IS NULL) AS "location", count(*) FILTER (WHERE on_street_name IS NULL) AS "on_street_name", count(*) FILTER (WHERE cross_street_name IS NULL) AS "cross_street_name", count(*) FILTER (WHERE off_street_name IS NULL) AS "off_street_name", count(*) FILTER (WHERE number_of_persons_injured IS NULL) AS "number_of_persons_injured", count(*) FILTER (WHERE number_of_persons_killed IS NULL) AS "number_of_persons_killed", count(*) FILTER (WHERE number_of_pedestrians_injured IS NULL) AS "number_of_pedestrians_injured", count(*) FILTER (WHERE number_of_pedestrians_killed IS NULL) AS "number_of_pedestrians_killed", count(*) FILTER (WHERE number_of_cyclist_injured IS NULL) AS "number_of_cyclist_injured", count(*) FILTER (WHERE number_of_cyclist_killed IS NULL) AS "number_of_cyclist_killed", count(*) FILTER (WHERE number_of_motorist_injured IS NULL) AS "number_of_motorist_injured", count(*) FILTER (WHERE number_of_motorist_killed IS NULL) AS "number_of_motorist_killed", count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL) AS "contributing_factor_vehicle_1", count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL) AS "contributing_factor_vehicle_2", count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL) AS "contributing_factor_vehicle_3", count(*) FILTER (WHERE contributing_factor_vehicle_4 IS NULL) AS "contributing_factor_vehicle_4", count(*) FILTER (WHERE contributing_factor_vehicle_5 IS NULL) AS "contributing_factor_vehicle_5", count(*) FILTER (WHERE vehicle_type_code_1 IS NULL) AS "vehicle_type_code_1", count(*) FILTER (WHERE vehicle_type_code_2 IS NULL) AS "vehicle_type_code_2", count(*) FILTER (WHERE vehicle_type_code_3 IS NULL) AS "vehicle_type_code_3", count(*) FILTER (WHERE vehicle_type_code_4 IS NULL) AS "vehicle_type_code_4", count(*) FILTER (WHERE vehicle_type_code_5 IS NULL) AS "vehicle_type_code_5", count(*) FILTER (WHERE ingested_at IS NULL) AS "ingested_at", count(*) FILTER (WHERE crash_hour IS NULL) AS "crash_hour", count(*) FILTER (WHERE crash_day IS NULL) AS "crash_day", count(*) FILTER (WHERE crash_month IS NULL) AS "crash_month", count(*) FILTER (WHERE crash_year IS NULL) AS "crash_year" FROM prepared) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
  CROSS JOIN (SELECT count(*) AS n FROM prepared) t
  UNION ALL
  SELECT 'joined' AS stage, column_name,
    CASE WHEN t.n > 0 THEN CAST(nulls AS DOUBLE) * CAST(100.0 AS DOUBLE) / t.n END AS null_pct
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE collision_id IS NULL) AS "collision_id", count(*) FILTER (WHERE crash_date IS NULL) AS "crash_date", count(*) FILTER (WHERE crash_time IS NULL) AS "crash_time", count(*) FILTER (WHERE borough IS NULL) AS "borough", count(*) FILTER (WHERE zip_code IS NULL) AS "zip_code", count(*) FILTER (WHERE latitude IS NULL) AS "latitude", count(*) FILTER (WHERE longitude IS NULL) AS "longitude", count(*) FILTER (WHERE location IS NULL) AS "location", count(*) FILTER (WHERE on_street_name IS NULL) AS "on_street_name", count(*) FILTER (WHERE cross_street_name IS NULL) AS "cross_street_name", count(*) FILTER (WHERE off_street_name IS NULL) AS "off_street_name", count(*) FILTER (WHERE number_of_persons_injured IS NULL) AS "number_of_persons_injured", count(*) FILTER (WHERE number_of_persons_killed IS NULL) AS "number_of_persons_killed", count(*) FILTER (WHERE number_of_pedestrians_injured IS NULL) AS "number_of_pedestrians_injured", count(*) FILTER (WHERE number_of_pedestrians_killed IS NULL) AS "number_of_pedestrians_killed", count(*) FILTER (WHERE number_of_cyclist_injured IS NULL) AS "number_of_cyclist_injured", count(*) FILTER (WHERE number_of_cyclist_killed IS NULL) AS "number_of_cyclist_killed", count(*) FILTER (WHERE number_of_motorist_injured IS NULL) AS "number_of_motorist_injured", count(*) FILTER (WHERE number_of_motorist_killed IS NULL) AS "number_of_motorist_killed", count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL) AS "contributing_factor_vehicle_1", count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL) AS "contributing_factor_vehicle_2", count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL) AS "contributing_factor_vehicle_3", count(*) FILTER (WHERE contributing_factor_vehicle_4 IS NULL) AS "contributing_factor_vehicle_4", count(*) FILTER (WHERE contributing_factor_vehicle_5 IS NULL) AS "contributing_factor_vehicle_5", count(*) FILTER (WHERE vehicle_type_code_1 IS NULL) AS "vehicle_type_code_1", count(*) FILTER (WHERE vehicle_type_code_2 IS NULL) AS "vehicle_type_code_2", count(*) FILTER (WHERE vehicle_type_code_3 IS NULL) AS "vehicle_type_code_3", count(*) FILTER (WHERE vehicle_type_code_4 IS NULL) AS "vehicle_type_code_4", count(*) FILTER (WHERE vehicle_type_code_5 IS NULL) AS "vehicle_type_code_5", count(*) FILTER (WHERE ingested_at IS NULL) AS "ingested_at", count(*) FILTER (WHERE crash_hour IS NULL) AS "crash_hour", count(*) FILTER (WHERE crash_day IS NULL) AS "crash_day", count(*) FILTER (WHERE crash_month IS NULL) AS "crash_month", count(*) FILTER (WHERE crash_year IS NULL) AS "crash_year", count(*) FILTER (WHERE holiday_date IS NULL) AS "holiday_date", count(*) FILTER (WHERE holiday_name IS NULL) AS "holiday_name", count(*) FILTER (WHERE is_public_holiday IS NULL) AS "is_public_holiday" FROM joined) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
  CROSS JOIN (SELECT count(*) AS n FROM joined) t
  UNION ALL
  SELECT 'final' AS stage, column_name,
    CASE WHEN t.n > 0 THEN CAST(nulls AS DOUBLE) * CAST(100.0 AS DOUBLE) / t.n END AS null_pct
  FROM (UNPIVOT (SELECT count(*) FILTER (WHERE collision_id IS NULL) AS "collision_id", count(*) FILTER (WHERE crash_date IS NULL) AS "crash_date", count(*) FILTER (WHERE crash_time IS NULL) AS "crash_time", count(*) FILTER (WHERE zip_code IS NULL) AS "zip_code", count(*) FILTER (WHERE latitude IS NULL) AS "latitude", count(*) FILTER (WHERE longitude IS NULL) AS "longitude", count(*) FILTER (WHERE location IS NULL) AS "location", count(*) FILTER (WHERE on_street_name IS NULL) AS "on_street_name", count(*) FILTER (WHERE cross_street_name IS NULL) AS "cross_street_name", count(*) FILTER (WHERE off_street_name IS NULL) AS "off_street_name", count(*) FILTER (WHERE number_of_persons_injured IS NULL) AS "number_of_persons_injured", count(*) FILTER (WHERE number_of_persons_killed IS NULL) AS "number_of_persons_killed", count(*) FILTER (WHERE number_of_pedestrians_injured IS NULL) AS "number_of_pedestrians_injured", count(*) FILTER (WHERE number_of_pedestrians_killed IS NULL) AS "number_of_pedestrians_killed", count(*) FILTER (WHERE number_of_cyclist_injured IS NULL) AS "number_of_cyclist_injured", count(*) FILTER (WHERE number_of_cyclist_killed IS NULL) AS "number_of_cyclist_killed", count(*) FILTER (WHERE number_of_motorist_injured IS NULL) AS "number_of_motorist_injured", count(*) FILTER (WHERE number_of_motorist_killed IS NULL) AS "number_of_motorist_killed", count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL) AS "contributing_factor_vehicle_1", count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL) AS "contributing_factor_vehicle_2", count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL) AS "contributing_factor_vehicle_3", count(*) FILTER (WHERE contributing_factor_vehicle_4 IS NULL) AS "contributing_factor_vehicle_4", count(*) FILTER (WHERE contributing_factor_vehicle_5 IS NULL) AS "contributing_factor_vehicle_5", count(*) FILTER (WHERE vehicle_type_code_1 IS NULL) AS "vehicle_type_code_1", count(*) FILTER (WHERE vehicle_type_code_2 IS NULL) AS "vehicle_type_code_2", count(*) FILTER (WHERE vehicle_type_code_3 IS NULL) AS "vehicle_type_code_3", count(*) FILTER (WHERE vehicle_type_code_4 IS NULL) AS "vehicle_type_code_4", count(*) FILTER (WHERE vehicle_type_code_5 IS NULL) AS "vehicle_type_code_5", count(*) FILTER (WHERE ingested_at IS NULL) AS "ingested_at", count(*) FILTER (WHERE crash_hour IS NULL) AS "crash_hour", count(*) FILTER (WHERE crash_day IS NULL) AS "crash_day", count(*) FILTER (WHERE crash_month IS NULL) AS "crash_month", count(*) FILTER (WHERE crash_year IS NULL) AS "crash_year", count(*) FILTER (WHERE holiday_name IS NULL) AS "holiday_name", count(*) FILTER (WHERE is_public_holiday IS NULL) AS "is_public_holiday", count(*) FILTER (WHERE Number_of_involved_Vehicles IS NULL) AS "Number_of_involved_Vehicles", count(*) FILTER (WHERE geometry IS NULL) AS "geometry", count(*) FILTER (WHERE BoroName IS NULL) AS "BoroName", count(*) FILTER (WHERE total_injured IS NULL) AS "total_injured", count(*) FILTER (WHERE total_killed IS NULL) AS "total_killed", count(*) FILTER (WHERE severity IS NULL) AS "severity", count(*) FILTER (WHERE location_type IS NULL) AS "location_type" FROM final) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
  CROSS JOIN (SELECT count(*) AS n FROM final) t)
