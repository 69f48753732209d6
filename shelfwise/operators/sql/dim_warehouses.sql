SELECT w.warehouse_id, w.warehouse_city, w.warehouse_state, r.store_region AS warehouse_region
FROM stage_warehouses w
LEFT JOIN (SELECT DISTINCT store_city, store_state, store_region FROM stage_stores) r
  ON w.warehouse_city = r.store_city AND w.warehouse_state = r.store_state
