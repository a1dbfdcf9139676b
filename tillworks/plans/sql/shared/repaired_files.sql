SELECT *, [CASE n WHEN 'price' THEN 'sale_price' WHEN 'unit_cost' THEN 'cost' ELSE n END FOR n IN tidy] AS names
FROM (SELECT *, [translate(trim(n, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR n IN header] AS tidy
      FROM checked_files WHERE NOT passed)
