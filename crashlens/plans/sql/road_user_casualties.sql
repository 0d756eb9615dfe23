SELECT BoroName, crash_year, road_user, injured, killed FROM (
  SELECT BoroName, crash_year, 'pedestrians' AS road_user,
    CAST(COALESCE(sum(number_of_pedestrians_injured), 0) AS BIGINT) AS injured,
    CAST(COALESCE(sum(number_of_pedestrians_killed), 0) AS BIGINT) AS killed
  FROM final GROUP BY BoroName, crash_year
  UNION ALL
  SELECT BoroName, crash_year, 'cyclist',
    CAST(COALESCE(sum(number_of_cyclist_injured), 0) AS BIGINT),
    CAST(COALESCE(sum(number_of_cyclist_killed), 0) AS BIGINT)
  FROM final GROUP BY BoroName, crash_year
  UNION ALL
  SELECT BoroName, crash_year, 'motorist',
    CAST(COALESCE(sum(number_of_motorist_injured), 0) AS BIGINT),
    CAST(COALESCE(sum(number_of_motorist_killed), 0) AS BIGINT)
  FROM final GROUP BY BoroName, crash_year)
