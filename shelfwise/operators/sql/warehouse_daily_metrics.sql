SELECT i.warehouse_id, i.warehouse_city, i.warehouse_state, i.warehouse_region, i.snapshot_date,
       i.total_quantity_available, i.total_reorder_threshold, i.products_stocked_out, i.total_products_tracked,
       ((20000 * i.products_stocked_out + i.total_products_tracked) // (2 * i.total_products_tracked)) / 100.0
         AS daily_stockout_rate_pct,
       CASE WHEN i.total_reorder_threshold <> 0
            THEN (sign(i.total_quantity_available) * sign(i.total_reorder_threshold)
                  * ((200 * abs(i.total_quantity_available) + abs(i.total_reorder_threshold))
                     // (2 * abs(i.total_reorder_threshold)))) / 100.0 END AS stock_utilisation_ratio,
       CAST(coalesce(s.total_shipments, 0) AS BIGINT) AS total_shipments,
       CAST(coalesce(s.total_quantity_shipped, 0) AS BIGINT) AS total_quantity_shipped,
       CAST(coalesce(s.on_time_shipments, 0) AS BIGINT) AS on_time_shipments,
       CAST(coalesce(s.late_shipments, 0) AS BIGINT) AS late_shipments,
       CAST(coalesce(s.pending_shipments, 0) AS BIGINT) AS pending_shipments,
       CASE WHEN s.on_time_shipments + s.late_shipments > 0
            THEN ((20000 * s.on_time_shipments + s.on_time_shipments + s.late_shipments)
                  // (2 * (s.on_time_shipments + s.late_shipments))) / 100.0 END AS daily_on_time_rate_pct,
       CASE WHEN s.delay_n > 0
            THEN (sign(s.delay_sum) * ((200 * abs(s.delay_sum) + s.delay_n) // (2 * s.delay_n))) / 100.0 END
         AS avg_delay_days
FROM (
  SELECT warehouse_id, warehouse_city, warehouse_state, warehouse_region, snapshot_date,
         CAST(sum(quantity_available) AS BIGINT) AS total_quantity_available,
         CAST(sum(reorder_threshold) AS BIGINT) AS total_reorder_threshold,
         CAST(count(*) FILTER (WHERE coalesce(quantity_available <= reorder_threshold, false)) AS BIGINT)
           AS products_stocked_out,
         CAST(count(*) AS BIGINT) AS total_products_tracked
  FROM enrich_inventory
  GROUP BY warehouse_id, warehouse_city, warehouse_state, warehouse_region, snapshot_date
) i
LEFT JOIN (
  SELECT warehouse_id, shipment_date,
         count(shipment_id) AS total_shipments,
         sum(quantity_shipped) AS total_quantity_shipped,
         count(*) FILTER (WHERE delivery_status = 'On Time') AS on_time_shipments,
         count(*) FILTER (WHERE delivery_status = 'Late') AS late_shipments,
         count(*) FILTER (WHERE delivery_status = 'Pending') AS pending_shipments,
         sum(delay_in_days) FILTER (WHERE delay_in_days > 0) AS delay_sum,
         count(delay_in_days) FILTER (WHERE delay_in_days > 0) AS delay_n
  FROM delivery_metrics
  GROUP BY warehouse_id, shipment_date
) s ON i.warehouse_id = s.warehouse_id AND i.snapshot_date = s.shipment_date
