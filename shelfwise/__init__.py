"""shelfwise: retail supply-chain analytics on Spark.

Raw snapshots, sales shards and shipment files are landed as Parquet, staged into
a star schema, checked against data-quality rules, and summarised into marts on
stockouts, inventory risk, supplier delivery, warehouse efficiency and regional
demand. Every transform is a plain ``DataFrame -> DataFrame`` function that
triggers no action, so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
