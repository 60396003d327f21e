"""Results stay whole and equal under skew and when a dimension is too big to broadcast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfline.operators import catalog, silver
from shelfline.schemas import BUCKET_CATEGORIES, LISTINGS, TERM_BUCKETS, TERM_RULES
from tests.conftest import data_root, rows_of_spark
from shelfline.sources.tables import read_table


def test_rule_table_too_large_to_broadcast_gives_the_same_rows(spark):
    root = data_root("sf0.01")
    l = read_table(spark, root, "listings")
    rules = catalog.compile_rules(*[read_table(spark, root, n)
                                    for n in ["term_buckets", "bucket_categories", "term_rules"]])
    want = rows_of_spark(silver.build_silver(l, rules))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_of_spark(silver.build_silver(l, rules)) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_keeps_one_newest_row(spark):
    # A third of the rows share one silver key; the rest are spread over many keys.
    t0 = dt.datetime(2024, 1, 5, 6, 0)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        product = "hot" if hot else f"p{i}"
        rows.append((dt.date(2024, 1, 5), "bolt", "00000007", product, None, None, "Hardware", None,
                     f"Bolt {i}", None, None, 1.0, None, None, None, None, None, None,
                     f"{{\"i\": {i}}}", t0 + dt.timedelta(seconds=i)))
    l = spark.createDataFrame(rows, LISTINGS).repartition(16)
    buckets = spark.createDataFrame([("tools", 0, ["bolt"], None)], TERM_BUCKETS)
    cats = spark.createDataFrame([("tools", "hardware")], BUCKET_CATEGORIES)
    rules = catalog.compile_rules(buckets, cats, spark.createDataFrame([], TERM_RULES))
    out = silver.build_silver(l, rules)
    assert out.count() == 2001
    hot = out.where(F.col("product_id") == "hot").first()
    assert hot.description == "Bolt 2997"
