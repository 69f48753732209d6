SELECT product_id, warehouse_id, product_name, product_brand, product_category, supplier_id, supplier_name,
       warehouse_city, warehouse_state, warehouse_region,
       min(snapshot_date) AS stockout_start_date, max(snapshot_date) AS stockout_end_date,
       CAST(date_diff('day', min(snapshot_date), max(snapshot_date)) + 1 AS INTEGER) AS stockout_duration_days,
       min(quantity_available) AS min_quantity_during_stockout,
       max(reorder_threshold) AS reorder_threshold
FROM (
  SELECT *, sum(CASE WHEN is_low THEN 0 ELSE 1 END) OVER (
           PARTITION BY product_id, warehouse_id
           ORDER BY snapshot_date ASC NULLS LAST, quantity_available DESC NULLS FIRST,
                    reorder_threshold ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM (SELECT *, coalesce(quantity_available <= reorder_threshold, false) AS is_low FROM enrich_inventory)
)
WHERE is_low
GROUP BY product_id, warehouse_id, product_name, product_brand, product_category, supplier_id, supplier_name,
         warehouse_city, warehouse_state, warehouse_region, run_id
