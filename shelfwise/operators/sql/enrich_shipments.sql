SELECT s.shipment_id, s.warehouse_id, s.store_id, s.product_id, s.quantity_shipped, s.shipment_date,
       s.expected_delivery_date, s.actual_delivery_date, s.carrier,
       p.product_name, p.product_category, p.supplier_id, p.supplier_name, p.supplier_country,
       w.warehouse_city, w.warehouse_state, w.warehouse_region,
       st.store_name, st.store_city, st.store_state, st.store_region
FROM stage_shipments s
LEFT JOIN dim_products p ON s.product_id = p.product_id
LEFT JOIN dim_warehouses w ON s.warehouse_id = w.warehouse_id
LEFT JOIN dim_stores st ON s.store_id = st.store_id
