SELECT BoroName, crash_year, severity, collisions,
  CAST(collisions AS DOUBLE) / sum(collisions) OVER (PARTITION BY BoroName, crash_year) AS share
FROM (SELECT BoroName, crash_year, severity, count(*) AS collisions FROM final GROUP BY BoroName, crash_year, severity)
