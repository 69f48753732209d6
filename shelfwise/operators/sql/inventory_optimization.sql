SELECT product_id, warehouse_id, product_name, product_brand, product_category, supplier_name,
       warehouse_city, warehouse_state, warehouse_region,
       CAST(n AS BIGINT) AS total_stockout_events,
       CAST(total_days AS BIGINT) AS total_days_stocked_out,
       mean_h / 100.0 AS avg_stockout_duration_days,
       longest AS longest_stockout_days,
       first_start AS first_stockout_date,
       last_end AS most_recent_stockout_date,
       CAST(months AS BIGINT) AS months_with_stockout,
       CASE WHEN n >= 5 OR mean_h > 700 THEN 'High'
            WHEN n BETWEEN 2 AND 4 OR mean_h BETWEEN 300 AND 700 THEN 'Medium'
            ELSE 'Low' END AS stockout_risk_tier,
       CASE WHEN n >= 5 OR mean_h > 700 THEN 'Urgent'
            WHEN n BETWEEN 2 AND 4 OR mean_h BETWEEN 300 AND 700 THEN 'Monitor'
            ELSE 'Stable: No immediate action required' END AS optimization_recommendation
FROM (
  SELECT *, CASE WHEN n_days > 0
                 THEN sign(total_days) * ((200 * abs(total_days) + n_days) // (2 * n_days)) END AS mean_h
  FROM (
    SELECT product_id, warehouse_id, product_name, product_brand, product_category, supplier_name,
           warehouse_city, warehouse_state, warehouse_region,
           count(*) AS n, sum(stockout_duration_days) AS total_days, count(stockout_duration_days) AS n_days,
           max(stockout_duration_days) AS longest, min(stockout_start_date) AS first_start,
           max(stockout_end_date) AS last_end,
           count(DISTINCT date_trunc('month', stockout_start_date)) AS months
    FROM stockout_events
    GROUP BY product_id, warehouse_id, product_name, product_brand, product_category, supplier_name,
             warehouse_city, warehouse_state, warehouse_region
  )
)
