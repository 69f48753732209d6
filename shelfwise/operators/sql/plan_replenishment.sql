SELECT s.product_id, s.warehouse_id, snapshot_date, quantity_available, reorder_threshold,
       CAST(coalesce(units, 0) AS BIGINT) AS units_shipped,
       CASE WHEN quantity_available <= reorder_threshold THEN 0.0
            WHEN units > 0 THEN (quantity_available - reorder_threshold) / (units / 28.0) END AS days_to_threshold,
       CAST(CASE WHEN reorder_threshold IS NOT NULL
                 THEN greatest(reorder_threshold + coalesce(units, 0) - quantity_available, 0) END AS BIGINT) AS order_quantity
FROM (
  SELECT product_id, warehouse_id, CAST(snapshot_date AS DATE) AS snapshot_date,
         CAST(CAST(quantity_available AS DECIMAL(38,6)) AS BIGINT) AS quantity_available,
         CAST(CAST(reorder_threshold AS DECIMAL(38,6)) AS BIGINT) AS reorder_threshold
  FROM inventory_snapshots
  WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND snapshot_date IS NOT NULL AND quantity_available IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse_id
    ORDER BY CAST(snapshot_date AS DATE) DESC, _source_file_modified DESC, CAST(quantity_available AS DOUBLE) DESC,
             CAST(reorder_threshold AS DOUBLE) DESC NULLS LAST) = 1
) s
LEFT JOIN (
  SELECT product_id, warehouse_id, sum(quantity_shipped) AS units
  FROM stage_shipments,
       (SELECT max(CAST(snapshot_date AS DATE)) AS last_day FROM inventory_snapshots
        WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity_available IS NOT NULL)
  WHERE shipment_date BETWEEN last_day - 27 AND last_day
  GROUP BY ALL
) r ON r.product_id = s.product_id AND r.warehouse_id = s.warehouse_id
