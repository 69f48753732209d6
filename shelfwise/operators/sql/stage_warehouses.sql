SELECT warehouse_id, city AS warehouse_city, state AS warehouse_state
FROM (SELECT DISTINCT warehouse_id, city, state FROM warehouses)
