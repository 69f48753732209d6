SELECT shipment_id, warehouse_id, store_id, product_id,
       CAST(CAST(quantity_shipped AS DECIMAL(38,6)) AS BIGINT) AS quantity_shipped,
       CAST(shipment_date AS DATE) AS shipment_date,
       CAST(expected_delivery_date AS DATE) AS expected_delivery_date,
       CAST(actual_delivery_date AS DATE) AS actual_delivery_date, carrier
FROM (SELECT DISTINCT shipment_id, warehouse_id, store_id, product_id, quantity_shipped, shipment_date,
                      expected_delivery_date, actual_delivery_date, carrier FROM shipments_landed)
