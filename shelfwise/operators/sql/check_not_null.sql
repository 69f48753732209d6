SELECT 'stage_products' AS model, 'product_id' AS column_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM stage_products
UNION ALL
SELECT 'stage_products' AS model, 'product_name' AS column_name,
       CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS failures FROM stage_products
UNION ALL
SELECT 'stage_products' AS model, 'product_brand' AS column_name,
       CAST(count(*) FILTER (WHERE product_brand IS NULL) AS BIGINT) AS failures FROM stage_products
UNION ALL
SELECT 'stage_products' AS model, 'product_category' AS column_name,
       CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS failures FROM stage_products
UNION ALL
SELECT 'stage_products' AS model, 'unit_price' AS column_name,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM stage_products
UNION ALL
SELECT 'stage_products' AS model, 'supplier_id' AS column_name,
       CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS failures FROM stage_products
UNION ALL
SELECT 'stage_suppliers' AS model, 'supplier_id' AS column_name,
       CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS failures FROM stage_suppliers
UNION ALL
SELECT 'stage_suppliers' AS model, 'supplier_name' AS column_name,
       CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS failures FROM stage_suppliers
UNION ALL
SELECT 'stage_suppliers' AS model, 'supplier_category' AS column_name,
       CAST(count(*) FILTER (WHERE supplier_category IS NULL) AS BIGINT) AS failures FROM stage_suppliers
UNION ALL
SELECT 'stage_suppliers' AS model, 'supplier_country' AS column_name,
       CAST(count(*) FILTER (WHERE supplier_country IS NULL) AS BIGINT) AS failures FROM stage_suppliers
UNION ALL
SELECT 'stage_warehouses' AS model, 'warehouse_id' AS column_name,
       CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS failures FROM stage_warehouses
UNION ALL
SELECT 'stage_warehouses' AS model, 'warehouse_city' AS column_name,
       CAST(count(*) FILTER (WHERE warehouse_city IS NULL) AS BIGINT) AS failures FROM stage_warehouses
UNION ALL
SELECT 'stage_warehouses' AS model, 'warehouse_state' AS column_name,
       CAST(count(*) FILTER (WHERE warehouse_state IS NULL) AS BIGINT) AS failures FROM stage_warehouses
UNION ALL
SELECT 'stage_stores' AS model, 'store_id' AS column_name,
       CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS failures FROM stage_stores
UNION ALL
SELECT 'stage_stores' AS model, 'store_name' AS column_name,
       CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS failures FROM stage_stores
UNION ALL
SELECT 'stage_stores' AS model, 'store_city' AS column_name,
       CAST(count(*) FILTER (WHERE store_city IS NULL) AS BIGINT) AS failures FROM stage_stores
UNION ALL
SELECT 'stage_stores' AS model, 'store_state' AS column_name,
       CAST(count(*) FILTER (WHERE store_state IS NULL) AS BIGINT) AS failures FROM stage_stores
UNION ALL
SELECT 'stage_stores' AS model, 'store_region' AS column_name,
       CAST(count(*) FILTER (WHERE store_region IS NULL) AS BIGINT) AS failures FROM stage_stores
UNION ALL
SELECT 'stage_stores' AS model, 'store_open_date' AS column_name,
       CAST(count(*) FILTER (WHERE store_open_date IS NULL) AS BIGINT) AS failures FROM stage_stores
UNION ALL
SELECT 'stage_inventory' AS model, 'product_id' AS column_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM stage_inventory
UNION ALL
SELECT 'stage_inventory' AS model, 'warehouse_id' AS column_name,
       CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS failures FROM stage_inventory
UNION ALL
SELECT 'stage_inventory' AS model, 'snapshot_date' AS column_name,
       CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS failures FROM stage_inventory
UNION ALL
SELECT 'stage_inventory' AS model, 'quantity_available' AS column_name,
       CAST(count(*) FILTER (WHERE quantity_available IS NULL) AS BIGINT) AS failures FROM stage_inventory
UNION ALL
SELECT 'stage_inventory' AS model, 'reorder_threshold' AS column_name,
       CAST(count(*) FILTER (WHERE reorder_threshold IS NULL) AS BIGINT) AS failures FROM stage_inventory
UNION ALL
SELECT 'stage_shipments' AS model, 'shipment_id' AS column_name,
       CAST(count(*) FILTER (WHERE shipment_id IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'warehouse_id' AS column_name,
       CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'store_id' AS column_name,
       CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'product_id' AS column_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'quantity_shipped' AS column_name,
       CAST(count(*) FILTER (WHERE quantity_shipped IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'shipment_date' AS column_name,
       CAST(count(*) FILTER (WHERE shipment_date IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'expected_delivery_date' AS column_name,
       CAST(count(*) FILTER (WHERE expected_delivery_date IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_shipments' AS model, 'carrier' AS column_name,
       CAST(count(*) FILTER (WHERE carrier IS NULL) AS BIGINT) AS failures FROM stage_shipments
UNION ALL
SELECT 'stage_sales' AS model, 'transaction_id' AS column_name,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'store_id' AS column_name,
       CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'product_id' AS column_name,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'quantity_sold' AS column_name,
       CAST(count(*) FILTER (WHERE quantity_sold IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'unit_price' AS column_name,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'sale_amount' AS column_name,
       CAST(count(*) FILTER (WHERE sale_amount IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'transaction_date' AS column_name,
       CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS failures FROM stage_sales
UNION ALL
SELECT 'stage_sales' AS model, 'transaction_timestamp' AS column_name,
       CAST(count(*) FILTER (WHERE transaction_timestamp IS NULL) AS BIGINT) AS failures FROM stage_sales
