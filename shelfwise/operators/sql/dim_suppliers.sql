SELECT supplier_id, supplier_name, supplier_category, supplier_country FROM stage_suppliers
