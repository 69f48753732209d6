SELECT supplier_id, supplier_name, category AS supplier_category, country AS supplier_country
FROM (SELECT DISTINCT supplier_id, supplier_name, category, country FROM suppliers)
