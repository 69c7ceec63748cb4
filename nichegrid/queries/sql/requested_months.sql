SELECT strftime(first_day, '%Y-%m') AS ym, strftime(first_day, 'daily/%Y%m/') AS folder
FROM generate_series(DATE '2015-01-01', DATE '2018-12-01', INTERVAL 1 MONTH) months(first_day)
