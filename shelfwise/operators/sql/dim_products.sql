SELECT p.product_id, p.product_name, p.product_brand, p.product_category, p.unit_price, p.supplier_id,
       s.supplier_name, s.supplier_category, s.supplier_country
FROM stage_products p LEFT JOIN stage_suppliers s ON p.supplier_id = s.supplier_id
