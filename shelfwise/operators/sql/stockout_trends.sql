SELECT product_id, warehouse_id, product_name, product_brand, product_category, supplier_name,
       warehouse_city, warehouse_state, warehouse_region, stockout_start_date, stockout_end_date,
       stockout_duration_days, min_quantity_during_stockout, reorder_threshold,
       CAST(date_trunc('month', stockout_start_date) AS DATE) AS stockout_month,
       CAST(year(stockout_start_date) AS INTEGER) AS stockout_year,
       CAST(month(stockout_start_date) AS INTEGER) AS stockout_month_number,
       CAST(count(*) OVER (PARTITION BY product_id, warehouse_id, date_trunc('month', stockout_start_date))
            AS BIGINT) AS stockouts_in_month,
       CAST(sum(stockout_duration_days) OVER (PARTITION BY product_id, warehouse_id,
                                              date_trunc('month', stockout_start_date))
            AS BIGINT) AS total_stockout_days_in_month,
       CAST(row_number() OVER (PARTITION BY product_id, warehouse_id
                               ORDER BY stockout_start_date ASC NULLS LAST, stockout_end_date ASC NULLS LAST,
                                        product_name ASC NULLS FIRST, product_brand ASC NULLS FIRST,
                                        product_category ASC NULLS FIRST, supplier_name ASC NULLS FIRST,
                                        warehouse_city ASC NULLS FIRST, warehouse_state ASC NULLS FIRST,
                                        warehouse_region ASC NULLS FIRST,
                                        min_quantity_during_stockout ASC NULLS FIRST,
                                        reorder_threshold ASC NULLS FIRST)
            AS BIGINT) AS cumulative_stockout_events
FROM stockout_events
