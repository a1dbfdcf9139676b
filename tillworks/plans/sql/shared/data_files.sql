SELECT *, split_part(object_key, '/', 1) AS dataset,
       [l FOR l IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') IF l != ''] AS lines
FROM (SELECT *, regexp_extract(uri, '(?s)^[^/]*/[^/]*/[^/]*/(.*)$', 1) AS object_key FROM drop_files)
WHERE regexp_full_match(object_key, '(?s)(orders|order_items|products)/.*') AND ends_with(object_key, '.csv')
