SELECT store_id, store_name, city AS store_city, state AS store_state, region AS store_region,
       CASE WHEN regexp_full_match(store_open_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(store_open_date, '%d/%m/%Y') AS DATE) END AS store_open_date
FROM (SELECT DISTINCT store_id, store_name, city, state, region, store_open_date FROM stores)
