SELECT warehouse_id, warehouse_city, warehouse_state, warehouse_region,
       s_h / 100.0 AS avg_stockout_rate_pct,
       u_h / 100.0 AS avg_stock_utilisation_ratio,
       o_h / 100.0 AS avg_on_time_delivery_rate_pct,
       d_h / 100.0 AS avg_delay_days,
       max_products_stocked_out_in_a_day,
       CAST(CASE WHEN days > 0 THEN sign(q_sum) * ((2 * abs(q_sum) + days) // (2 * days)) END AS DOUBLE)
         AS avg_daily_stock_level,
       total_shipments_processed, total_units_shipped,
       CASE WHEN ship_days > 0 THEN ((200 * ship_sum + ship_days) // (2 * ship_days)) / 100.0 END
         AS avg_daily_shipments,
       total_late_shipments, first_observed_date, last_observed_date, total_days_observed,
       CAST(rank() OVER (ORDER BY s_h ASC NULLS LAST, o_h DESC NULLS LAST) AS INTEGER) AS efficiency_rank,
       CASE WHEN s_h <= 500 AND o_h >= 9000 THEN 'Excellent'
            WHEN s_h <= 1500 AND o_h >= 7500 THEN 'Good'
            WHEN s_h <= 3000 OR o_h >= 6000 THEN 'Needs Improvement'
            ELSE 'Poor' END AS efficiency_tier
FROM (
  SELECT *,
         CASE WHEN s_n > 0 THEN sign(s_sum) * ((200 * abs(s_sum) + 100 * s_n) // (200 * s_n)) END AS s_h,
         CASE WHEN u_n > 0 THEN sign(u_sum) * ((200 * abs(u_sum) + 100 * u_n) // (200 * u_n)) END AS u_h,
         CASE WHEN o_n > 0 THEN sign(o_sum) * ((200 * abs(o_sum) + 100 * o_n) // (200 * o_n)) END AS o_h,
         CASE WHEN d_n > 0 THEN sign(d_sum) * ((200 * abs(d_sum) + 100 * d_n) // (200 * d_n)) END AS d_h
  FROM (
    SELECT warehouse_id, warehouse_city, warehouse_state, warehouse_region,
           sum(CAST(round(daily_stockout_rate_pct * 100) AS HUGEINT)) AS s_sum,
           count(daily_stockout_rate_pct) AS s_n,
           sum(CAST(round(stock_utilisation_ratio * 100) AS HUGEINT)) AS u_sum,
           count(stock_utilisation_ratio) AS u_n,
           sum(CAST(round(daily_on_time_rate_pct * 100) AS HUGEINT)) AS o_sum,
           count(daily_on_time_rate_pct) AS o_n,
           sum(CAST(round(avg_delay_days * 100) AS HUGEINT)) AS d_sum,
           count(avg_delay_days) AS d_n,
           max(products_stocked_out) AS max_products_stocked_out_in_a_day,
           sum(total_quantity_available) AS q_sum,
           count(total_quantity_available) AS days,
           CAST(sum(total_shipments) AS BIGINT) AS total_shipments_processed,
           CAST(sum(total_quantity_shipped) AS BIGINT) AS total_units_shipped,
           sum(total_shipments) FILTER (WHERE total_shipments > 0) AS ship_sum,
           count(total_shipments) FILTER (WHERE total_shipments > 0) AS ship_days,
           CAST(sum(late_shipments) AS BIGINT) AS total_late_shipments,
           min(snapshot_date) AS first_observed_date,
           max(snapshot_date) AS last_observed_date,
           CAST(count(DISTINCT snapshot_date) AS BIGINT) AS total_days_observed
    FROM warehouse_daily_metrics
    GROUP BY warehouse_id, warehouse_city, warehouse_state, warehouse_region
  )
)
