SELECT i.product_id, i.warehouse_id, i.snapshot_date, i.quantity_available, i.reorder_threshold,
       p.product_name, p.product_brand, p.product_category, p.supplier_id, p.supplier_name,
       w.warehouse_city, w.warehouse_state, w.warehouse_region
FROM stage_inventory i
LEFT JOIN dim_products p ON i.product_id = p.product_id
LEFT JOIN dim_warehouses w ON i.warehouse_id = w.warehouse_id
