SELECT 'stage_stores' AS model, 'store_region' AS column_name, CAST(store_region AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_stores WHERE store_region IS NOT NULL AND store_region NOT IN ('West', 'South', 'Midwest', 'East') GROUP BY store_region
UNION ALL
SELECT 'dim_warehouses' AS model, 'warehouse_region' AS column_name, CAST(warehouse_region AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM dim_warehouses WHERE warehouse_region IS NOT NULL AND warehouse_region NOT IN ('West', 'South', 'Midwest', 'East') GROUP BY warehouse_region
UNION ALL
SELECT 'fact_shipments' AS model, 'delivery_status' AS column_name, CAST(delivery_status AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM fact_shipments WHERE delivery_status IS NOT NULL AND delivery_status NOT IN ('On Time', 'Late', 'Pending') GROUP BY delivery_status
