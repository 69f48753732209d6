SELECT transaction_id, store_id, product_id, quantity_sold,
       CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
       CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(5,4)) AS discount_pct,
       CAST(CAST(sale_amount AS VARCHAR) AS DECIMAL(10,2)) AS sale_amount,
       transaction_timestamp, CAST(transaction_timestamp AS DATE) AS transaction_date
FROM (SELECT DISTINCT transaction_id, store_id, product_id, quantity_sold, unit_price, discount_pct,
                      sale_amount, transaction_timestamp FROM sales_transactions)
