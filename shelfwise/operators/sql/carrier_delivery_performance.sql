SELECT carrier, total_shipments, on_time_shipments, late_shipments, pending_shipments,
       CASE WHEN on_time_shipments + late_shipments > 0
            THEN ((20000 * on_time_shipments + on_time_shipments + late_shipments)
                  // (2 * (on_time_shipments + late_shipments))) / 100.0 END AS on_time_delivery_rate_pct,
       CASE WHEN delay_n > 0
            THEN (sign(delay_sum) * ((200 * abs(delay_sum) + delay_n) // (2 * delay_n))) / 100.0 END
         AS avg_delay_days,
       longest_delay_days
FROM (
  SELECT carrier,
         CAST(count(shipment_id) AS BIGINT) AS total_shipments,
         CAST(count(*) FILTER (WHERE delivery_status = 'On Time') AS BIGINT) AS on_time_shipments,
         CAST(count(*) FILTER (WHERE delivery_status = 'Late') AS BIGINT) AS late_shipments,
         CAST(count(*) FILTER (WHERE delivery_status = 'Pending') AS BIGINT) AS pending_shipments,
         sum(delay_in_days) FILTER (WHERE delay_in_days > 0) AS delay_sum,
         count(delay_in_days) FILTER (WHERE delay_in_days > 0) AS delay_n,
         CAST(max(delay_in_days) AS INTEGER) AS longest_delay_days
  FROM delivery_metrics
  GROUP BY carrier
)
