SELECT shipment_id, warehouse_id, store_id, product_id, quantity_shipped, shipment_date,
       expected_delivery_date, actual_delivery_date, carrier, supplier_id, delivery_status, is_on_time,
       delay_in_days, warehouse_region, store_region
FROM delivery_metrics
