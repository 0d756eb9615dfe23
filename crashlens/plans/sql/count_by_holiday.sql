SELECT holiday_name, collision_count,
  CAST(row_number() OVER (ORDER BY collision_count DESC, holiday_name) AS INTEGER) AS rank
FROM (SELECT holiday_name, count(*) AS collision_count FROM final WHERE holiday_name IS NOT NULL GROUP BY holiday_name)
