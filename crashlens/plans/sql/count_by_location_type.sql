SELECT BoroName, location_type, count(*) AS collisions,
  CAST(sum(total_injured) AS BIGINT) AS injured, CAST(sum(total_killed) AS BIGINT) AS killed
FROM final GROUP BY BoroName, location_type
