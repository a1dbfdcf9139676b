SELECT max(text) FILTER (column_name = 'id') AS id,
       max(text) FILTER (column_name = 'category') AS category,
       max(text) FILTER (column_name = 'name') AS name,
       max(text) FILTER (column_name = 'department') AS department,
       max(text) FILTER (column_name = 'brand') AS brand,
       max(as_money) FILTER (column_name = 'retail_price') AS retail_price,
       max(as_money) FILTER (column_name = 'cost') AS cost,
       batch_no
FROM valid_cells WHERE dataset = 'products' GROUP BY uri, batch_no, row_no
