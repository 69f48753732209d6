SELECT date_day,
       CAST(year(date_day) AS INTEGER) AS year,
       CAST(month(date_day) AS INTEGER) AS month_number,
       left(monthname(date_day), 3) AS month_name,
       CAST(quarter(date_day) AS INTEGER) AS quarter_number,
       'Q' || CAST(quarter(date_day) AS VARCHAR) AS quarter_name,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       left(dayname(date_day), 3) AS day_name,
       CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
       CAST(date_trunc('month', date_day) AS DATE) AS first_day_of_month,
       CAST(date_trunc('quarter', date_day) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('year', date_day) AS DATE) AS first_day_of_year,
       dayofweek(date_day) IN (0, 6) AS is_weekend
FROM (SELECT CAST(DATE '2015-01-01' + CAST(i AS INTEGER) AS DATE) AS date_day FROM range(4383) t(i))
