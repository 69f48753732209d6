SELECT m.store_region, m.product_id, m.product_name, m.product_brand, m.product_category, m.supplier_id,
       m.supplier_name, m.year, m.month_number, m.month_name, m.quarter_number, m.quarter_name,
       m.first_day_of_month, m.first_day_of_quarter, m.total_transactions, m.total_quantity_sold,
       m.total_revenue, m.avg_transaction_value, m.avg_discount_pct, m.active_stores, m.prev_month_revenue,
       m.prev_month_quantity, m.mom_revenue_growth_pct, m.mom_quantity_growth_pct,
       CAST(rank() OVER (PARTITION BY m.store_region, m.first_day_of_month
                         ORDER BY m.total_revenue DESC NULLS LAST) AS INTEGER) AS product_revenue_rank_in_region,
       r.region_rank AS region_revenue_rank_in_month,
       sum(m.rev_c) OVER run / 100.0 AS cumulative_revenue,
       CAST(sum(m.total_quantity_sold) OVER run AS BIGINT) AS cumulative_quantity_sold,
       CASE WHEN m.mom_revenue_growth_pct IS NULL THEN 'Insufficient Data'
            WHEN m.mom_revenue_growth_pct >= 10 THEN 'Growing'
            WHEN m.mom_revenue_growth_pct >= -10 THEN 'Stable'
            ELSE 'Declining' END AS demand_trend
FROM (SELECT *, CAST(round(total_revenue * 100) AS HUGEINT) AS rev_c FROM sales_demand_metrics) m
LEFT JOIN (
  SELECT store_region, first_day_of_month,
         CAST(rank() OVER (PARTITION BY first_day_of_month
                           ORDER BY sum(CAST(round(total_revenue * 100) AS HUGEINT)) DESC NULLS LAST)
              AS INTEGER) AS region_rank
  FROM sales_demand_metrics
  GROUP BY store_region, first_day_of_month
) r ON m.store_region IS NOT DISTINCT FROM r.store_region
   AND m.first_day_of_month IS NOT DISTINCT FROM r.first_day_of_month
WINDOW run AS (PARTITION BY m.store_region, m.product_id
               ORDER BY m.first_day_of_month ASC NULLS LAST, m.product_name ASC NULLS FIRST,
                        m.product_brand ASC NULLS FIRST, m.product_category ASC NULLS FIRST,
                        m.supplier_id ASC NULLS FIRST, m.supplier_name ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
