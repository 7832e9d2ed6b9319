WITH span AS (
    SELECT make_date(least(2016, min(year(order_purchase_date))), 1, 1) AS first_day,
           make_date(greatest(2018, max(year(order_purchase_date))), 12, 31) AS last_day
    FROM stg_orders
), days AS (
    SELECT first_day + elapsed::INTEGER AS date_day
    FROM (SELECT first_day, unnest(range(last_day - first_day + 1)) AS elapsed FROM span)
)
SELECT date_day, year(date_day) AS year, month(date_day) AS month, day(date_day) AS day,
       dayofweek(date_day) AS day_of_week, monthname(date_day) AS month_name, dayname(date_day) AS day_name,
       isodow(date_day) > 5 AS is_weekend, count(order_id) AS order_rows
FROM days LEFT JOIN stg_orders ON order_purchase_date = date_day
GROUP BY date_day
