SELECT product_id, product_name, brand AS product_brand, category AS product_category,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price, supplier_id
FROM (SELECT DISTINCT product_id, product_name, brand, category, unit_price, supplier_id FROM products)
