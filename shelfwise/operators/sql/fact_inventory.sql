SELECT product_id, warehouse_id, snapshot_date, quantity_available, reorder_threshold, warehouse_region,
       coalesce(quantity_available <= reorder_threshold, false) AS is_stockout
FROM enrich_inventory
