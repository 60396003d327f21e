"""The basket price index with missing prices and several runs per day."""

from __future__ import annotations

import datetime as dt

from shelfline.operators.basket import basket_price_index


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def test_index_compares_the_same_items_and_ignores_missing_prices(spark):
    rows = [
        (1, _at(1, 8), "milk", "s1", 2.0), (2, _at(1, 18), "milk", "s1", 4.0),
        (3, _at(1, 20), "milk", "s1", None), (1, _at(1, 8), "eggs", "s1", 0.0),
        (4, _at(2, 8), "milk", "s1", 5.0), (4, _at(2, 8), "eggs", "s1", 3.0),
        (5, _at(3, 8), "milk", "s1", None), (5, _at(3, 8), "eggs", "s1", 6.0),
        (6, _at(1, 8), "milk", "s2", None),
    ]
    snapshots = spark.createDataFrame(
        rows, "run_id long, snapshot_ts timestamp, canonical_product_id string, location_id string, price double")
    specs = spark.createDataFrame([("milk",), ("eggs",), ("rice",)], "canonical_product_id string")
    got = {(r.location_id, r.snapshot_date.day): tuple(r)[2:] for r in basket_price_index(snapshots, specs).collect()}
    assert got == {
        ("s1", 1): (3, 1, 4.0, 100.0),
        ("s1", 2): (3, 2, 8.0, 100 * 8 / 7),
        ("s1", 3): (3, 1, 6.0, 200.0),
        ("s2", 1): (3, 0, None, None),
    }
