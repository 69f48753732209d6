SELECT store_id, store_name, store_city, store_state, store_region, store_open_date FROM stage_stores
