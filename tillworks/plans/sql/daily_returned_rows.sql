SELECT day AS order_date, count(*) AS item_rows, count(*) FILTER (status = 'returned') AS returned_rows
FROM item_rows_dated GROUP BY day
