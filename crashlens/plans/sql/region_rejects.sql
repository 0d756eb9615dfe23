SELECT year, date, localName, counties, is_global AS "global" FROM holidays
WHERE NOT (len(list_filter(counties, lambda c: contains(c, 'US-NY'))) > 0 OR counties IS NULL OR COALESCE(is_global, false))
