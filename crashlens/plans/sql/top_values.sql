SELECT column_name, value, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT column_name, value, count, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank
  FROM (
    SELECT column_name, value, count(*) AS count
    FROM (UNPIVOT (SELECT crash_time, zip_code, location, on_street_name, cross_street_name, off_street_name, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, contributing_factor_vehicle_5, vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, vehicle_type_code_5, crash_day, crash_month, holiday_name, BoroName, severity, location_type FROM final) ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY column_name, value))
WHERE rank <= 20
