"""Approximate queries stay within their stated error bounds of the exact answers."""

from pyspark.sql import functions as F

from shelfwise.plans.models import models_at


def test_active_store_estimates(spark, data_dir):
    models = models_at(spark, f"{data_dir}/sf0.01")
    exact_distinct = (models.enrich_sales.groupBy("store_region", "product_id", "first_day_of_month")
                      .agg(F.count_distinct("store_id").alias("exact")))
    approx = models.approx_active_stores
    keys = ["store_region", "product_id", "first_day_of_month"]
    joined = approx.join(exact_distinct, [approx[k].eqNullSafe(exact_distinct[k]) for k in keys]).collect()
    assert len(joined) == approx.count() == exact_distinct.count() > 0
    errors = [abs(r.approx_active_stores - r.exact) / r.exact if r.exact else r.approx_active_stores
              for r in joined]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.20


def test_delay_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    models = models_at(spark, f"{data_dir}/sf0.01")
    delays = {}
    for r in models.delivery_metrics.where("delay_in_days is not null").select("supplier_id", "delay_in_days").collect():
        delays.setdefault(r.supplier_id, []).append(r.delay_in_days)
    for row in models.approx_delivery_delay_quantiles.collect():
        values = sorted(delays[row.supplier_id])
        n = len(values)
        assert row.delivered_shipments == n
        for q, got in ((0.5, row.delay_p50), (0.9, row.delay_p90)):
            target, slack = q * n, max(1.0, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1
