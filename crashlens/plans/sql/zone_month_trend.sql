SELECT BoroName, month, collisions, collisions - prev AS change,
  CASE WHEN prev <> 0 THEN CAST(collisions - prev AS DOUBLE) / prev END AS pct_change
FROM (
  SELECT s.BoroName, s.month, COALESCE(m.n, 0) AS collisions,
    lag(COALESCE(m.n, 0)) OVER (PARTITION BY s.BoroName ORDER BY s.month) AS prev
  FROM (SELECT z.BoroName, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 MONTH)) AS DATE) AS month
        FROM (SELECT DISTINCT BoroName FROM final) z,
             (SELECT CAST(date_trunc('month', min(crash_date)) AS DATE) AS lo,
                     CAST(date_trunc('month', max(crash_date)) AS DATE) AS hi FROM final) r) s
  LEFT JOIN (SELECT BoroName, CAST(date_trunc('month', crash_date) AS DATE) AS month, count(*) AS n
             FROM final GROUP BY 1, 2) m
    ON s.BoroName = m.BoroName AND s.month = m.month)
