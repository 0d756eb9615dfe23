SELECT 'before' AS stage, date, count(*) AS occurrences FROM holidays
WHERE len(list_filter(counties, lambda c: contains(c, 'US-NY'))) > 0 OR counties IS NULL OR COALESCE(is_global, false)
GROUP BY date HAVING count(*) > 1
UNION ALL
SELECT 'after' AS stage, strftime(holiday_date, '%Y-%m-%d') AS date, count(*) AS occurrences FROM calendar
GROUP BY holiday_date HAVING count(*) > 1
