SELECT h.holiday_date, h.holiday_name, h.offset, h.day, COALESCE(d.n, 0) AS collisions
FROM (SELECT holiday_date, holiday_name, CAST(o AS INTEGER) AS offset, CAST(holiday_date + CAST(o AS INTEGER) AS DATE) AS day
      FROM calendar, (SELECT unnest(range(-3, 4)) AS o)) h
LEFT JOIN (SELECT crash_date, count(*) AS n FROM final GROUP BY crash_date) d ON h.day = d.crash_date
