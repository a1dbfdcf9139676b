SELECT to_timestamp(first_second) AS window_start, to_timestamp(first_second + 86400) AS window_end, category,
       count(*) AS item_count, sum(sale_price)::DECIMAL(18,2) AS revenue
FROM (SELECT p.category, i.sale_price, (floor(epoch(i.created_at) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS first_second
      FROM first_items i LEFT JOIN current_products p ON p.id = i.product_id WHERE i.created_at IS NOT NULL)
GROUP BY first_second, category
