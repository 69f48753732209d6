inventory_snapshots AS (
  SELECT * FROM (
    SELECT *, max(CAST(_source_file_modified AT TIME ZONE 'UTC' AS DATE))
                OVER (PARTITION BY product_id, warehouse_id, CAST(snapshot_date AS DATE)) AS latest
    FROM inventory_snapshots)
  WHERE CAST(_source_file_modified AT TIME ZONE 'UTC' AS DATE) = latest
     OR product_id IS NULL OR warehouse_id IS NULL OR snapshot_date IS NULL
),
shipments_landed AS (
  SELECT * FROM (
    SELECT *, max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY shipment_id) AS latest
    FROM shipments_landed)
  WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) = latest OR shipment_id IS NULL
),
sales_transactions AS (
  SELECT * FROM (
    SELECT *, max(CAST(_extracted_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY transaction_id) AS latest
    FROM sales_transactions)
  WHERE CAST(_extracted_at AT TIME ZONE 'UTC' AS DATE) = latest OR transaction_id IS NULL
)
