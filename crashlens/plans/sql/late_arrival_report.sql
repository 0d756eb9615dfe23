SELECT landing_month, count(*) AS rows_landed,
  count(*) FILTER (WHERE lag_days > 7) AS late_rows,
  count(*) FILTER (WHERE d IS NULL) AS undated_rows,
  CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (
  SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month, d,
    date_diff('day', d, CAST(ingested_at AS DATE)) AS lag_days
  FROM (SELECT ingested_at, CAST(COALESCE(try_strptime(crash_date, '%m/%d/%Y'), try_strptime(crash_date, '%Y-%m-%d'),
      try_strptime(crash_date, '%Y-%m-%dT%H:%M:%S.%g')) AS DATE) AS d FROM raw))
GROUP BY landing_month
