SELECT holiday_name, crash_year, count(*) AS collision_count
FROM final WHERE holiday_name IS NOT NULL GROUP BY holiday_name, crash_year
