SELECT supplier_id, supplier_name,
       CAST(count(*) AS BIGINT) AS total_stockout_events,
       CAST(sum(stockout_duration_days) AS BIGINT) AS total_days_stocked_out,
       CAST(count(DISTINCT {'p': product_id, 'w': warehouse_id}) AS BIGINT) AS pairs_affected,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_affected,
       max(stockout_end_date) AS latest_stockout_end
FROM stockout_events
GROUP BY supplier_id, supplier_name
