SELECT (SELECT min(crash_date) FROM prepared) AS earliest_crash_date,
  (SELECT min(holiday_date) FROM calendar) AS earliest_holiday_date
