SELECT s.transaction_id, s.store_id, s.product_id, s.quantity_sold, s.unit_price, s.discount_pct,
       s.sale_amount, s.transaction_timestamp, s.transaction_date,
       p.product_name, p.product_brand, p.product_category, p.supplier_id, p.supplier_name,
       st.store_name, st.store_city, st.store_state, st.store_region,
       d.year, d.month_number, d.month_name, d.quarter_number, d.quarter_name,
       d.first_day_of_month, d.first_day_of_quarter
FROM stage_sales s
LEFT JOIN dim_products p ON s.product_id = p.product_id
LEFT JOIN dim_stores st ON s.store_id = st.store_id
LEFT JOIN dim_date d ON s.transaction_date = d.date_day
