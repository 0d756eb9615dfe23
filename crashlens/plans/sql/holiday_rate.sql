SELECT is_public_holiday, count(*) AS days, CAST(sum(n) AS BIGINT) AS collisions,
  CAST(sum(n) AS DOUBLE) / count(*) AS mean_per_day
FROM (SELECT f.day, f.is_public_holiday, COALESCE(d.n, 0) AS n
      FROM (SELECT d.day, CASE WHEN c.holiday_date IS NULL THEN 0 ELSE 1 END AS is_public_holiday
   FROM (SELECT CAST(unnest(generate_series(make_date(CAST(min(year(holiday_date)) AS BIGINT), 1, 1),
                                          make_date(CAST(max(year(holiday_date)) AS BIGINT), 12, 31),
                                          INTERVAL 1 DAY)) AS DATE) AS day
   FROM calendar HAVING count(*) > 0) d LEFT JOIN calendar c ON d.day = c.holiday_date) f
      LEFT JOIN (SELECT crash_date, count(*) AS n FROM final GROUP BY crash_date) d ON f.day = d.crash_date)
GROUP BY is_public_holiday
