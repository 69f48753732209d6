SELECT product_id, warehouse_id, CAST(snapshot_date AS DATE) AS snapshot_date,
       CAST(CAST(quantity_available AS DECIMAL(38,6)) AS BIGINT) AS quantity_available,
       CAST(CAST(reorder_threshold AS DECIMAL(38,6)) AS BIGINT) AS reorder_threshold
FROM (SELECT DISTINCT product_id, warehouse_id, snapshot_date, quantity_available, reorder_threshold
      FROM inventory_snapshots)
