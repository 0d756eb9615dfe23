SELECT BoroName, is_public_holiday, days, collisions, mean_per_day,
  CASE WHEN max(mean_per_day) FILTER (WHERE is_public_holiday = 0) OVER (PARTITION BY BoroName) <> 0
    THEN max(mean_per_day) FILTER (WHERE is_public_holiday = 1) OVER (PARTITION BY BoroName)
       / max(mean_per_day) FILTER (WHERE is_public_holiday = 0) OVER (PARTITION BY BoroName) END AS ratio
FROM (
  SELECT g.BoroName, g.is_public_holiday, k.days, COALESCE(c.n, 0) AS collisions,
    CAST(COALESCE(c.n, 0) AS DOUBLE) / k.days AS mean_per_day
  FROM (SELECT DISTINCT BoroName, unnest([1, 0]) AS is_public_holiday FROM final) g
  JOIN (SELECT is_public_holiday, count(*) AS days FROM (SELECT d.day, CASE WHEN c.holiday_date IS NULL THEN 0 ELSE 1 END AS is_public_holiday
   FROM (SELECT CAST(unnest(generate_series(make_date(CAST(min(year(holiday_date)) AS BIGINT), 1, 1),
                                          make_date(CAST(max(year(holiday_date)) AS BIGINT), 12, 31),
                                          INTERVAL 1 DAY)) AS DATE) AS day
   FROM calendar HAVING count(*) > 0) d LEFT JOIN calendar c ON d.day = c.holiday_date) GROUP BY is_public_holiday) k
    ON g.is_public_holiday = k.is_public_holiday
  LEFT JOIN (SELECT f.BoroName, d.is_public_holiday, count(*) AS n
             FROM final f JOIN (SELECT d.day, CASE WHEN c.holiday_date IS NULL THEN 0 ELSE 1 END AS is_public_holiday
   FROM (SELECT CAST(unnest(generate_series(make_date(CAST(min(year(holiday_date)) AS BIGINT), 1, 1),
                                          make_date(CAST(max(year(holiday_date)) AS BIGINT), 12, 31),
                                          INTERVAL 1 DAY)) AS DATE) AS day
   FROM calendar HAVING count(*) > 0) d LEFT JOIN calendar c ON d.day = c.holiday_date) d ON f.crash_date = d.day GROUP BY 1, 2) c
    ON g.BoroName = c.BoroName AND g.is_public_holiday = c.is_public_holiday)
