SELECT holiday_date, holiday_name FROM calendar
