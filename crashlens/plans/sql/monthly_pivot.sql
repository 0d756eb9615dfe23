SELECT crash_year,
  count(collision_id) FILTER (WHERE crash_month = 'January') AS January,
  count(collision_id) FILTER (WHERE crash_month = 'February') AS February,
  count(collision_id) FILTER (WHERE crash_month = 'March') AS March,
  count(collision_id) FILTER (WHERE crash_month = 'April') AS April,
  count(collision_id) FILTER (WHERE crash_month = 'May') AS May,
  count(collision_id) FILTER (WHERE crash_month = 'June') AS June,
  count(collision_id) FILTER (WHERE crash_month = 'July') AS July,
  count(collision_id) FILTER (WHERE crash_month = 'August') AS August,
  count(collision_id) FILTER (WHERE crash_month = 'September') AS September,
  count(collision_id) FILTER (WHERE crash_month = 'October') AS October,
  count(collision_id) FILTER (WHERE crash_month = 'November') AS November,
  count(collision_id) FILTER (WHERE crash_month = 'December') AS December
FROM final GROUP BY crash_year
