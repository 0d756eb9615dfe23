SELECT BoroName, crash_year, collisions, injured, collisions - prev AS yoy_change,
  CASE WHEN prev <> 0 THEN CAST(collisions - prev AS DOUBLE) / prev END AS yoy_pct
FROM (
  SELECT s.BoroName, s.crash_year, COALESCE(y.n, 0) AS collisions, CAST(COALESCE(y.inj, 0) AS BIGINT) AS injured,
    lag(COALESCE(y.n, 0)) OVER (PARTITION BY s.BoroName ORDER BY s.crash_year) AS prev
  FROM (SELECT z.BoroName, CAST(unnest(range(r.lo, r.hi + 1)) AS INTEGER) AS crash_year
        FROM (SELECT DISTINCT BoroName FROM final) z,
             (SELECT min(crash_year) AS lo, max(crash_year) AS hi FROM final) r) s
  LEFT JOIN (SELECT BoroName, crash_year, count(*) AS n, sum(total_injured) AS inj FROM final GROUP BY 1, 2) y
    ON s.BoroName = y.BoroName AND s.crash_year = y.crash_year)
