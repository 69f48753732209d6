SELECT store_region, product_id, product_name, product_brand, product_category, supplier_id, supplier_name,
       year, month_number, month_name, quarter_number, quarter_name, first_day_of_month, first_day_of_quarter,
       total_transactions, total_quantity_sold,
       rev_c / 100.0 AS total_revenue,
       CASE WHEN amt_n > 0 THEN sign(rev_c) * ((200 * abs(rev_c) + 100 * amt_n) // (200 * amt_n)) / 100.0 END
         AS avg_transaction_value,
       CASE WHEN disc_n > 0 THEN sign(disc_sum) * ((2 * abs(disc_sum) + disc_n) // (2 * disc_n)) / 100.0 END
         AS avg_discount_pct,
       active_stores,
       prev_c / 100.0 AS prev_month_revenue,
       prev_q AS prev_month_quantity,
       prev_quarter_c / 100.0 AS prev_quarter_revenue,
       CASE WHEN prev_c <> 0
            THEN sign(rev_c - prev_c) * sign(prev_c)
                 * ((20000 * abs(rev_c - prev_c) + abs(prev_c)) // (2 * abs(prev_c))) / 100.0 END
         AS mom_revenue_growth_pct,
       CASE WHEN prev_q <> 0
            THEN sign(total_quantity_sold - prev_q) * sign(prev_q)
                 * ((20000 * abs(total_quantity_sold - prev_q) + abs(prev_q)) // (2 * abs(prev_q))) / 100.0 END
         AS mom_quantity_growth_pct
FROM (
  SELECT *,
         lag(rev_c) OVER w AS prev_c,
         lag(total_quantity_sold) OVER w AS prev_q,
         CASE WHEN qi IS NOT NULL THEN sum(rev_c) OVER (PARTITION BY store_region, product_id ORDER BY qi RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) END AS prev_quarter_c
  FROM (
    SELECT store_region, product_id, product_name, product_brand, product_category, supplier_id, supplier_name,
           year, month_number, month_name, quarter_number, quarter_name, first_day_of_month,
           first_day_of_quarter,
           CAST(count(transaction_id) AS BIGINT) AS total_transactions,
           CAST(sum(quantity_sold) AS BIGINT) AS total_quantity_sold,
           sum(CAST(sale_amount * 100 AS HUGEINT)) AS rev_c,
           count(sale_amount) AS amt_n,
           sum(CAST(discount_pct * 10000 AS HUGEINT)) AS disc_sum,
           count(discount_pct) AS disc_n,
           CAST(count(DISTINCT store_id) AS BIGINT) AS active_stores,
           year * 4 + quarter_number - 1 AS qi
    FROM enrich_sales
    GROUP BY store_region, product_id, product_name, product_brand, product_category, supplier_id,
             supplier_name, year, month_number, month_name, quarter_number, quarter_name,
             first_day_of_month, first_day_of_quarter
  )
  WINDOW w AS (PARTITION BY store_region, product_id
               ORDER BY first_day_of_month ASC NULLS LAST, product_name ASC NULLS FIRST, product_brand ASC NULLS FIRST, product_category ASC NULLS FIRST, supplier_id ASC NULLS FIRST, supplier_name ASC NULLS FIRST)
)
