SELECT crash_day, crash_hour, count(*) AS collisions,
  CAST(sum(total_injured) AS BIGINT) AS injured, CAST(sum(total_killed) AS BIGINT) AS killed
FROM final WHERE crash_hour IS NOT NULL GROUP BY crash_day, crash_hour
