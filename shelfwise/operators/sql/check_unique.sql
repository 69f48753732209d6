SELECT 'stage_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_suppliers' AS model, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_warehouses' AS model, 'warehouse_id' AS column_name, CAST(warehouse_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_warehouses WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_stores' AS model, 'store_id' AS column_name, CAST(store_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_shipments' AS model, 'shipment_id' AS column_name, CAST(shipment_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
UNION ALL
SELECT 'stage_sales' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_sales WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
