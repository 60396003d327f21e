"""Distributed ranking inside groups equals a plain window rank, also for a hot group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators.audit import rank_within_groups
from shelfline.session import fresh_path


def test_rank_within_groups_matches_window_on_a_hot_group(spark):
    # One group holds most rows; descriptions include NULL and repeats across groups.
    rows = [("hot", f"d{i:05d}" if i % 97 else None, f"c{i % 3}") for i in range(3000)]
    rows += [(f"g{i % 7}", f"d{i:05d}", "c") for i in range(300)]
    df = spark.createDataFrame(rows, "search_term string, description string, categories string").distinct()
    df = df.repartition(11)
    got = rank_within_groups(df, "search_term", ["description", "categories"], fresh_path(spark, "rank"))
    w = Window.partitionBy("search_term").orderBy(F.col("description").asc_nulls_first(),
                                                  F.col("categories").asc_nulls_first())
    want = df.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
