SELECT transaction_id, store_id, product_id, quantity_sold, unit_price, discount_pct, sale_amount,
       transaction_timestamp, transaction_date, supplier_id, store_region, year, month_number,
       quarter_number, first_day_of_month, first_day_of_quarter
FROM enrich_sales
