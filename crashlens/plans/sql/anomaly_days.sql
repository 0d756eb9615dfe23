SELECT BoroName, crash_date, collisions, zone_mean, zone_sd, (collisions - zone_mean) / zone_sd AS z
FROM (
  SELECT *, avg(collisions) OVER (PARTITION BY BoroName) AS zone_mean,
    stddev_pop(collisions) OVER (PARTITION BY BoroName) AS zone_sd
  FROM (SELECT s.BoroName, s.crash_date, COALESCE(d.n, 0) AS collisions,
  avg(COALESCE(d.n, 0)) OVER (PARTITION BY s.BoroName ORDER BY s.crash_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM (SELECT z.BoroName, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY)) AS DATE) AS crash_date
   FROM (SELECT DISTINCT BoroName FROM final) z,
        (SELECT min(crash_date) AS lo, max(crash_date) AS hi FROM final) r) s
LEFT JOIN (SELECT BoroName, crash_date, count(*) AS n FROM final GROUP BY BoroName, crash_date) d
  ON s.BoroName = d.BoroName AND s.crash_date = d.crash_date
))
WHERE zone_sd > 0 AND collisions > zone_mean + 3 * zone_sd
