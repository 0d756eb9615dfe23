SELECT year, date, localName, name, countryCode, fixed, "global", counties, launchYear, types
FROM holiday_rows
