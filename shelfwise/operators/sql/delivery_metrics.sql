SELECT *,
       CASE WHEN actual_delivery_date IS NULL THEN 'Pending'
            WHEN actual_delivery_date <= expected_delivery_date THEN 'On Time'
            ELSE 'Late' END AS delivery_status,
       CASE WHEN actual_delivery_date IS NOT NULL
            THEN coalesce(actual_delivery_date <= expected_delivery_date, false) END AS is_on_time,
       CAST(date_diff('day', expected_delivery_date, actual_delivery_date) AS INTEGER) AS delay_in_days
FROM enrich_shipments
