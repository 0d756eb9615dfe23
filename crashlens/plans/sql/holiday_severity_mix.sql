SELECT is_public_holiday, severity, collisions,
  CAST(collisions AS DOUBLE) / sum(collisions) OVER (PARTITION BY is_public_holiday) AS share
FROM (SELECT is_public_holiday, severity, count(*) AS collisions FROM final GROUP BY is_public_holiday, severity)
