SELECT 'inventory' AS fact_name, 'products' AS dimension, d.product_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT product_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT product_brand) + CAST(count(product_brand) < count(*) AS INT) > 1 THEN 'product_brand' END,
           CASE WHEN count(DISTINCT product_category) + CAST(count(product_category) < count(*) AS INT) > 1 THEN 'product_category' END,
           CASE WHEN count(DISTINCT product_name) + CAST(count(product_name) < count(*) AS INT) > 1 THEN 'product_name' END,
           CASE WHEN count(DISTINCT supplier_category) + CAST(count(supplier_category) < count(*) AS INT) > 1 THEN 'supplier_category' END,
           CASE WHEN count(DISTINCT supplier_country) + CAST(count(supplier_country) < count(*) AS INT) > 1 THEN 'supplier_country' END,
           CASE WHEN count(DISTINCT supplier_id) + CAST(count(supplier_id) < count(*) AS INT) > 1 THEN 'supplier_id' END,
           CASE WHEN count(DISTINCT supplier_name) + CAST(count(supplier_name) < count(*) AS INT) > 1 THEN 'supplier_name' END,
           CASE WHEN count(DISTINCT unit_price) + CAST(count(unit_price) < count(*) AS INT) > 1 THEN 'unit_price' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_products GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT product_id, count(*) AS n, coalesce(sum(quantity_available), 0) AS u FROM stage_inventory GROUP BY 1) f ON f.product_id = d.product_id
UNION ALL
SELECT 'shipments' AS fact_name, 'products' AS dimension, d.product_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT product_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT product_brand) + CAST(count(product_brand) < count(*) AS INT) > 1 THEN 'product_brand' END,
           CASE WHEN count(DISTINCT product_category) + CAST(count(product_category) < count(*) AS INT) > 1 THEN 'product_category' END,
           CASE WHEN count(DISTINCT product_name) + CAST(count(product_name) < count(*) AS INT) > 1 THEN 'product_name' END,
           CASE WHEN count(DISTINCT supplier_category) + CAST(count(supplier_category) < count(*) AS INT) > 1 THEN 'supplier_category' END,
           CASE WHEN count(DISTINCT supplier_country) + CAST(count(supplier_country) < count(*) AS INT) > 1 THEN 'supplier_country' END,
           CASE WHEN count(DISTINCT supplier_id) + CAST(count(supplier_id) < count(*) AS INT) > 1 THEN 'supplier_id' END,
           CASE WHEN count(DISTINCT supplier_name) + CAST(count(supplier_name) < count(*) AS INT) > 1 THEN 'supplier_name' END,
           CASE WHEN count(DISTINCT unit_price) + CAST(count(unit_price) < count(*) AS INT) > 1 THEN 'unit_price' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_products GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT product_id, count(*) AS n, coalesce(sum(quantity_shipped), 0) AS u FROM stage_shipments GROUP BY 1) f ON f.product_id = d.product_id
UNION ALL
SELECT 'sales' AS fact_name, 'products' AS dimension, d.product_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT product_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT product_brand) + CAST(count(product_brand) < count(*) AS INT) > 1 THEN 'product_brand' END,
           CASE WHEN count(DISTINCT product_category) + CAST(count(product_category) < count(*) AS INT) > 1 THEN 'product_category' END,
           CASE WHEN count(DISTINCT product_name) + CAST(count(product_name) < count(*) AS INT) > 1 THEN 'product_name' END,
           CASE WHEN count(DISTINCT supplier_category) + CAST(count(supplier_category) < count(*) AS INT) > 1 THEN 'supplier_category' END,
           CASE WHEN count(DISTINCT supplier_country) + CAST(count(supplier_country) < count(*) AS INT) > 1 THEN 'supplier_country' END,
           CASE WHEN count(DISTINCT supplier_id) + CAST(count(supplier_id) < count(*) AS INT) > 1 THEN 'supplier_id' END,
           CASE WHEN count(DISTINCT supplier_name) + CAST(count(supplier_name) < count(*) AS INT) > 1 THEN 'supplier_name' END,
           CASE WHEN count(DISTINCT unit_price) + CAST(count(unit_price) < count(*) AS INT) > 1 THEN 'unit_price' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_products GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT product_id, count(*) AS n, coalesce(sum(quantity_sold), 0) AS u FROM stage_sales GROUP BY 1) f ON f.product_id = d.product_id
UNION ALL
SELECT 'inventory' AS fact_name, 'warehouses' AS dimension, d.warehouse_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT warehouse_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT warehouse_city) + CAST(count(warehouse_city) < count(*) AS INT) > 1 THEN 'warehouse_city' END,
           CASE WHEN count(DISTINCT warehouse_region) + CAST(count(warehouse_region) < count(*) AS INT) > 1 THEN 'warehouse_region' END,
           CASE WHEN count(DISTINCT warehouse_state) + CAST(count(warehouse_state) < count(*) AS INT) > 1 THEN 'warehouse_state' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_warehouses GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT warehouse_id, count(*) AS n, coalesce(sum(quantity_available), 0) AS u FROM stage_inventory GROUP BY 1) f ON f.warehouse_id = d.warehouse_id
UNION ALL
SELECT 'shipments' AS fact_name, 'warehouses' AS dimension, d.warehouse_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT warehouse_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT warehouse_city) + CAST(count(warehouse_city) < count(*) AS INT) > 1 THEN 'warehouse_city' END,
           CASE WHEN count(DISTINCT warehouse_region) + CAST(count(warehouse_region) < count(*) AS INT) > 1 THEN 'warehouse_region' END,
           CASE WHEN count(DISTINCT warehouse_state) + CAST(count(warehouse_state) < count(*) AS INT) > 1 THEN 'warehouse_state' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_warehouses GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT warehouse_id, count(*) AS n, coalesce(sum(quantity_shipped), 0) AS u FROM stage_shipments GROUP BY 1) f ON f.warehouse_id = d.warehouse_id
UNION ALL
SELECT 'shipments' AS fact_name, 'stores' AS dimension, d.store_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT store_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT store_city) + CAST(count(store_city) < count(*) AS INT) > 1 THEN 'store_city' END,
           CASE WHEN count(DISTINCT store_name) + CAST(count(store_name) < count(*) AS INT) > 1 THEN 'store_name' END,
           CASE WHEN count(DISTINCT store_open_date) + CAST(count(store_open_date) < count(*) AS INT) > 1 THEN 'store_open_date' END,
           CASE WHEN count(DISTINCT store_region) + CAST(count(store_region) < count(*) AS INT) > 1 THEN 'store_region' END,
           CASE WHEN count(DISTINCT store_state) + CAST(count(store_state) < count(*) AS INT) > 1 THEN 'store_state' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_stores GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT store_id, count(*) AS n, coalesce(sum(quantity_shipped), 0) AS u FROM stage_shipments GROUP BY 1) f ON f.store_id = d.store_id
UNION ALL
SELECT 'sales' AS fact_name, 'stores' AS dimension, d.store_id AS dimension_id, k AS dimension_rows, differing_columns,
       n AS fact_rows, n * (k - 1) AS added_rows, CAST(u * (k - 1) AS BIGINT) AS added_units
FROM (SELECT store_id, count(*) AS k, list_filter([
           CASE WHEN count(DISTINCT store_city) + CAST(count(store_city) < count(*) AS INT) > 1 THEN 'store_city' END,
           CASE WHEN count(DISTINCT store_name) + CAST(count(store_name) < count(*) AS INT) > 1 THEN 'store_name' END,
           CASE WHEN count(DISTINCT store_open_date) + CAST(count(store_open_date) < count(*) AS INT) > 1 THEN 'store_open_date' END,
           CASE WHEN count(DISTINCT store_region) + CAST(count(store_region) < count(*) AS INT) > 1 THEN 'store_region' END,
           CASE WHEN count(DISTINCT store_state) + CAST(count(store_state) < count(*) AS INT) > 1 THEN 'store_state' END], lambda c: c IS NOT NULL) AS differing_columns
      FROM dim_stores GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT store_id, count(*) AS n, coalesce(sum(quantity_sold), 0) AS u FROM stage_sales GROUP BY 1) f ON f.store_id = d.store_id
