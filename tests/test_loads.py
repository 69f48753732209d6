"""Raw loads over small files written by the tests; their rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.sinks.lake import (create_from_inferred_schema, create_table_for_files, describe_columns,
                                  full_refresh, load_files_by_name)
from shelfwise.sources.csv_snapshot import normalize_sheet, read_csv_snapshot, read_seed
from shelfwise.sources.sales_sync import CURSOR_SCHEMA, cursor_increment, sync_increment

from .helpers import rows_of


def test_csv_snapshot_keeps_text_and_metadata(spark, tmp_path):
    folder = tmp_path / "warehouses"
    folder.mkdir()
    (folder / "a.csv").write_text("warehouse_id,city,state\nWH-1,Town ,12\nWH-1,Town ,12\nWH-2,,\n")
    (folder / "b.csv").write_text("warehouse_id,city,state\nWH-3,City,State\n")
    when = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = read_csv_snapshot(spark, str(folder), ("warehouse_id", "city", "state"), when)
    got = rows.collect()
    assert len(got) == 4
    assert {r.city for r in got} == {"Town ", None, "City"}
    copies = rows.groupBy("_row_id").count().where("count > 1").collect()
    assert len(copies) == 1 and copies[0]["count"] == 2
    assert all(r._source_file_url.endswith((".csv")) for r in got)
    assert dict(rows.dtypes)["_source_file_modified"] == "timestamp"


def test_full_refresh_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    assert full_refresh(spark.createDataFrame([(1,), (2,)], "a int"), path) == 2
    assert full_refresh(spark.createDataFrame([(3,)], "a int"), path) == 1
    assert rows_of(spark.read.parquet(path)) == [(3,)]
    assert full_refresh(spark.createDataFrame([], "a int"), path) == 0
    assert spark.read.parquet(path).columns == ["a"] and spark.read.parquet(path).count() == 0


def test_store_sheet_blanks_and_one_load_time(spark):
    raw = spark.createDataFrame([("ST-1", None, "C", "S", "West", "5/3/2020"), ("ST-2", "N", "", None, "", None)],
                                "store_id string, store_name string, city string, state string, region string, "
                                "store_open_date string")
    sheet = normalize_sheet(raw).collect()
    assert [tuple(r)[:6] for r in sheet] == [("ST-1", "", "C", "S", "West", "5/3/2020"),
                                             ("ST-2", "N", "", "", "", "")]
    assert len({r.loaded_at for r in sheet}) == 1


def test_seed_reader(spark, tmp_path):
    seed = tmp_path / "seed.csv"
    seed.write_text("state,region\nOregon,West\nTexas,South\n")
    assert rows_of(read_seed(spark, str(seed))) == [("Oregon", "West"), ("Texas", "South")]


def test_create_never_alters(spark, tmp_path):
    landed, table = str(tmp_path / "landed"), str(tmp_path / "table")
    spark.createDataFrame([(1, "x")], "A int, b string").write.parquet(landed)
    assert create_from_inferred_schema(spark, landed, table)
    spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double").write.mode("overwrite").parquet(landed)
    assert not create_from_inferred_schema(spark, landed, table)
    assert rows_of(describe_columns(spark, "t", table)) == [("t", 1, "a", "int"), ("t", 2, "b", "string")]


def test_load_by_name_skips_loaded_files(spark, tmp_path):
    shards = tmp_path / "shards"
    spark.createDataFrame([(1, "a")], "ID int, name string").write.parquet(str(shards / "s1"))
    spark.createDataFrame([(2, "b", 9)], "id int, name string, extra int").write.parquet(str(shards / "s2"))
    spark.createDataFrame([(3,)], "id int").write.parquet(str(shards / "s3"))
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.parquet").load(str(shards))
               .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")))
    table = str(tmp_path / "table")
    create_table_for_files(spark, str(shards / "s1"), table)
    assert len(load_files_by_name(spark, listing, table)) == listing.count()
    before = spark.read.parquet(table).count()
    reloaded = load_files_by_name(spark, listing, table)
    assert spark.read.parquet(table).count() == before
    # Only files without rows leave no identity behind and are read again.
    empty = {r.path for r in spark.read.parquet(*reloaded).selectExpr("_metadata.file_path as path").collect()} \
        if reloaded else set()
    assert empty == set()
    assert rows_of(spark.read.parquet(table).select("ID", "name")) == [(1, "a"), (2, "b"), (3, None)]


def test_cursor_sync_is_inclusive_and_repeat_safe(spark, tmp_path):
    cut = dt.datetime(2026, 6, 15)
    cols = ("transaction_id string, store_id string, product_id string, quantity_sold bigint, unit_price double, "
            "discount_pct double, sale_amount double, transaction_timestamp timestamp_ntz, source_table string")
    source = spark.createDataFrame([
        ("T1", "S", "P", 1, 1.0, 0.0, 1.0, dt.datetime(2026, 6, 14), "sales_a"),
        ("T2", "S", "P", 1, 1.0, 0.0, 1.0, cut, "sales_a"),
        ("T3", "S", "P", 1, 1.0, 0.0, 1.0, dt.datetime(2026, 6, 16), "sales_a"),
        ("T4", "S", "P", 1, 1.0, 0.0, 1.0, dt.datetime(2026, 6, 1), "sales_b")], cols)
    cursors = spark.createDataFrame([("sales_a", cut), ("sales_b", cut)], CURSOR_SCHEMA)
    landing = str(tmp_path / "landing")
    source.where("transaction_id = 'T1'").write.parquet(f"{landing}/sync=initial")
    first = sync_increment(spark, source, cursors, landing, str(tmp_path / "c1"), "one")
    assert sorted(r.transaction_id for r in first.collect()) == ["T2", "T3"]
    saved = {r.source_table: r.cursor for r in spark.read.parquet(str(tmp_path / "c1")).collect()}
    assert saved == {"sales_a": dt.datetime(2026, 6, 16), "sales_b": cut}
    again = sync_increment(spark, source, cursors, landing, str(tmp_path / "c2"), "two")
    assert again.count() == 0


def test_csv_with_standard_quoting_and_wrong_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,v\n1,"5"" pipe, x"\n2,"two\nlines"\n')
    got = read_csv_snapshot(spark, str(tmp_path / "a.csv"), ["k", "v"]).select("k", "v")
    assert rows_of(got) == [("1", '5" pipe, x'), ("2", "two\nlines")]
    (tmp_path / "b.csv").write_text("v,k\nx,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv_snapshot(spark, str(tmp_path / "b.csv"), ["k", "v"]).collect()


def test_corrected_sales_are_synced_again(spark):
    source = "transaction_id string, store_id string, product_id string, quantity_sold bigint, unit_price double, discount_pct double, sale_amount double, transaction_timestamp timestamp_ntz, source_table string"
    row = lambda hour, amount: ("T1", "s", "p", 1, 1.0, 0.0, amount, dt.datetime(2026, 1, 1, hour), "sales_2026_01_01")
    cursors = spark.createDataFrame([("sales_2026_01_01", dt.datetime(2026, 1, 1, 8))], CURSOR_SCHEMA)
    found = cursor_increment(spark.createDataFrame([row(8, 1.0), row(9, 2.0)], source), cursors, spark.createDataFrame([row(8, 1.0)], source))
    assert [r.sale_amount for r in found.collect()] == [2.0]


def test_large_csv_files_are_split_unless_a_value_spans_lines(spark, tmp_path):
    header = "warehouse_id,city,state\n"
    plain = [(f"WH-{i}", 'the "old" town', None) for i in range(3000)]
    folder = tmp_path / "files in a folder"
    folder.mkdir()
    (folder / "plain.csv").write_text(header + "".join(f'{w},"the ""old"" town",\n' for w, *_ in plain))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_csv_snapshot(spark, str(folder), ("warehouse_id", "city", "state"))
        assert rows.rdd.getNumPartitions() > 3
        assert rows_of(rows.select("warehouse_id", "city", "state")) == sorted(plain)
        # One more file, with a value over two lines.
        (folder / "other file.csv").write_text(header + 'X1,"Upper\nTown",S\nX2,City,S\n')
        rows = read_csv_snapshot(spark, str(folder), ("warehouse_id", "city", "state"))
        assert rows_of(rows.select("warehouse_id", "city", "state")) == sorted(plain) + [("X1", "Upper\nTown", "S"), ("X2", "City", "S")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
