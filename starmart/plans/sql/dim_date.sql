SELECT DISTINCT date, year, month, monthname(date) AS month_name, week(date) AS week, dayname(date) AS weekday
FROM clean_sales
