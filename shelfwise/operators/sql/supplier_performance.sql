SELECT supplier_id, supplier_name, supplier_country, total_shipments, total_quantity_shipped,
       on_time_shipments, late_shipments, pending_shipments,
       rate_h / 100.0 AS on_time_delivery_rate_pct,
       delay_h / 100.0 AS avg_delay_days,
       longest_delay_days, first_shipment_date, most_recent_shipment_date, active_shipping_months,
       CAST(rank() OVER (ORDER BY rate_h DESC NULLS LAST) AS INTEGER) AS performance_rank,
       CASE WHEN rate_h >= 9000 THEN 'Excellent' WHEN rate_h >= 7500 THEN 'Good'
            WHEN rate_h >= 6000 THEN 'Needs Improvement' ELSE 'Poor' END AS performance_tier
FROM (
  SELECT *,
         CASE WHEN on_time_shipments + late_shipments > 0
              THEN (20000 * on_time_shipments + on_time_shipments + late_shipments)
                   // (2 * (on_time_shipments + late_shipments)) END AS rate_h,
         CASE WHEN delay_n > 0 THEN sign(delay_sum) * ((200 * abs(delay_sum) + delay_n) // (2 * delay_n)) END
           AS delay_h
  FROM (
    SELECT supplier_id, supplier_name, supplier_country,
           CAST(count(shipment_id) AS BIGINT) AS total_shipments,
           CAST(sum(quantity_shipped) AS BIGINT) AS total_quantity_shipped,
           CAST(count(*) FILTER (WHERE delivery_status = 'On Time') AS BIGINT) AS on_time_shipments,
           CAST(count(*) FILTER (WHERE delivery_status = 'Late') AS BIGINT) AS late_shipments,
           CAST(count(*) FILTER (WHERE delivery_status = 'Pending') AS BIGINT) AS pending_shipments,
           sum(delay_in_days) FILTER (WHERE delay_in_days > 0) AS delay_sum,
           count(delay_in_days) FILTER (WHERE delay_in_days > 0) AS delay_n,
           CAST(max(delay_in_days) AS INTEGER) AS longest_delay_days,
           min(shipment_date) AS first_shipment_date,
           max(shipment_date) AS most_recent_shipment_date,
           CAST(count(DISTINCT date_trunc('month', shipment_date)) AS BIGINT) AS active_shipping_months
    FROM delivery_metrics
    GROUP BY supplier_id, supplier_name, supplier_country
  )
)
