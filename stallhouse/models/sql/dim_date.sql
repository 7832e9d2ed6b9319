-- Only the days of the calendar; order_calendar states the columns that describe a day.
SELECT DATE '2016-01-01' + elapsed::INTEGER AS date_day
FROM range(DATE '2019-01-01' - DATE '2016-01-01') AS days(elapsed)
