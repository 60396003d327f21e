"""Physical plan shape: no Python outside the labeler, broadcast rule join, pruned reads."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfline.operators import silver
from shelfline.plans import queries
from shelfline.schemas import SILVER
from shelfline.session import fresh_path
from shelfline.sources import sinks
from shelfline.sources.tables import read_parquet_table_or_empty
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["build_silver", "score_listings", "flatten_listings", "filter_by_spec",
                                  "basket_price_snapshot", "reconcile_verdicts", "coverage_summary",
                                  "bronze_duplicate_keys", "conform_scraped", "ingest_summary"])
def test_no_python_in_plan(spark, name):
    plan = formatted(getattr(queries, name)(spark, data_root("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), name


def test_rule_join_is_broadcast_and_dedup_is_partial_first(spark):
    plan = formatted(queries.build_silver(spark, data_root("sf0.001")))
    assert "BroadcastHashJoin" in plan
    # The newest-row choice runs a partial top-1 per key before its shuffle.
    assert plan.count("WindowGroupLimit") >= 2


def test_projection_reaches_the_scan(spark):
    plan = formatted(queries.split_categories(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<product_id:string,categories:string>" in plan


def test_lookback_reaches_the_scan(spark):
    plan = formatted(queries.lookback_filter(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(snapshot_date,2025-05-06)" in plan


def test_silver_reads_prune_partitions(spark):
    path = fresh_path(spark, "pruning")
    sinks.upsert_partitions(spark, queries.build_silver(spark, data_root("sf0.001")), path)
    window = silver.lookback_filter(read_parquet_table_or_empty(spark, path, SILVER), "2025-05-20", 14)
    plan = formatted(window)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2025-05-06" in plan
