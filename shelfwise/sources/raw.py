"""Raw landed tables, one Parquet data set per source under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "inventory_snapshots",
    "sales_transactions",
    "shipments_landed",
    "shipment_files",
    "ingest_state",
    "products",
    "suppliers",
    "warehouses",
    "stores",
    "state_regions",
)


_CONNECTOR = "_source_file_url string, _source_file_modified timestamp, _row_id string, _extracted_at timestamp"
# Schemas of the landed raw tables. Declaring them spares every job the
# footer reads of schema inference; columns still match by name.
RAW_SCHEMAS = {
    "inventory_snapshots": "product_id string, warehouse_id string, snapshot_date string, "
                           f"quantity_available string, reorder_threshold string, {_CONNECTOR}",
    "sales_transactions": "transaction_id string, store_id string, product_id string, quantity_sold bigint, "
                          "unit_price double, discount_pct double, sale_amount double, "
                          "transaction_timestamp timestamp_ntz, source_table string, _row_id string, "
                          "_extracted_at timestamp, _generation_id bigint",
    "shipments_landed": "shipment_id string, warehouse_id string, store_id string, product_id string, "
                        "quantity_shipped string, shipment_date string, expected_delivery_date string, "
                        "actual_delivery_date string, carrier string, source_file string, loaded_at timestamp, "
                        "_extra_fields string",
    "shipment_files": "path string, modified_at timestamp, size_bytes bigint, content string",
    "ingest_state": "last_processed_date string, failed_dates array<string>",
    "products": f"product_id string, product_name string, brand string, category string, unit_price string, "
                f"supplier_id string, {_CONNECTOR}",
    "suppliers": f"supplier_id string, supplier_name string, category string, country string, {_CONNECTOR}",
    "warehouses": f"warehouse_id string, city string, state string, {_CONNECTOR}",
    "stores": "store_id string, store_name string, city string, state string, region string, "
              "store_open_date string, loaded_at timestamp",
    "state_regions": "state string, region string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


class RawTables:
    """Lazy access to the raw tables of one landing root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)


class RawView:
    """Raw tables of ``base`` with some tables replaced, e.g. by a new batch or
    by the rows of the pairs an increment touches."""

    def __init__(self, base, **tables: DataFrame):
        self._base = base
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._tables:
            return self._tables[name]
        return getattr(self._base, name)
