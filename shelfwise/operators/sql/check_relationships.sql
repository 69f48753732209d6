SELECT 'dim_products' AS model, 'supplier_id' AS column_name, CAST(c.supplier_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM dim_products c
WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stage_suppliers p WHERE p.supplier_id = c.supplier_id)
GROUP BY c.supplier_id
UNION ALL
SELECT 'fact_inventory' AS model, 'product_id' AS column_name, CAST(c.product_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_inventory c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'fact_inventory' AS model, 'warehouse_id' AS column_name, CAST(c.warehouse_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_inventory c
WHERE c.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_warehouses p WHERE p.warehouse_id = c.warehouse_id)
GROUP BY c.warehouse_id
UNION ALL
SELECT 'fact_shipments' AS model, 'product_id' AS column_name, CAST(c.product_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_shipments c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'fact_shipments' AS model, 'warehouse_id' AS column_name, CAST(c.warehouse_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_shipments c
WHERE c.warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_warehouses p WHERE p.warehouse_id = c.warehouse_id)
GROUP BY c.warehouse_id
UNION ALL
SELECT 'fact_shipments' AS model, 'store_id' AS column_name, CAST(c.store_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_shipments c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_stores p WHERE p.store_id = c.store_id)
GROUP BY c.store_id
UNION ALL
SELECT 'fact_sales' AS model, 'store_id' AS column_name, CAST(c.store_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_sales c
WHERE c.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_stores p WHERE p.store_id = c.store_id)
GROUP BY c.store_id
UNION ALL
SELECT 'fact_sales' AS model, 'product_id' AS column_name, CAST(c.product_id AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_sales c
WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)
GROUP BY c.product_id
UNION ALL
SELECT 'fact_sales' AS model, 'transaction_date' AS column_name, CAST(c.transaction_date AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_sales c
WHERE c.transaction_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_day = c.transaction_date)
GROUP BY c.transaction_date
