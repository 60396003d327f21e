"""Gold reports, product links and replayed labeler calls on small tables. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfline.operators import audit, coverage, gold, linking, silver, store_levels
from shelfline.schemas import SILVER
from shelfline.sources.sinks import upsert_partitions


def test_sizes(spark):
    sizes = {"3 lb bag": ("oz", 48), "1/2 gal": ("fl oz", 64), " Each ": ("ct", 1), "750 ML": ("fl oz", 750 / 29.5735295625),
             "1.5L": ("fl oz", 1.5 / 0.0295735295625), "12 fl oz\nbottle": ("fl oz", 12), "28.349523125 g": ("oz", 1), "24 ct": ("ct", 24),
             "6 x 12 oz": None, "0 oz": None, "1/0 lb": None, "lb": None, "3 lbs": None, "": None, None: None, "9" * 400 + " oz": None}
    unit, quantity = gold.parse_size("size")
    for r in spark.createDataFrame([(s,) for s in sizes], "size string").select("size", unit.alias("u"), quantity.alias("q")).collect():
        want = sizes[r["size"]]
        assert (r.u is None and r.q is None) if want is None else (r.u == want[0] and math.isclose(r.q, want[1]))


def test_linking_finds_every_similar_pair_under_a_popular_term(spark):
    import random

    draw = random.Random(2)
    sets = [draw.sample("a b c d e f g h i j k l".split(), draw.randint(1, 6)) for _ in range(400)]
    products = [("Milk", f"p{i:03}", " ".join(s)) for i, s in enumerate(sets[:300])] + [("milk ", None, "zz"), ("milk", "p999", None)]
    names = [("MILK", " ".join(s) + "!") for s in sets[300:]] + [("milk", "zz"), ("milk", " "), ("milk", None), ("tea", "a b")]
    got = {(r.search_term_norm, r.name_norm): (r.product_id, r.similarity) for r in linking.link_products(
        spark.createDataFrame(names, "query string, name string"),
        spark.createDataFrame(products, "search_term string, product_id string, description string")).collect()}
    want = {("milk", "zz"): (None, None), ("tea", "a b"): (None, None)}
    for s in sets[300:]:
        best = min((-len(set(s) & set(p)) / len(set(s) | set(p)), f"p{i:03}") for i, p in enumerate(sets[:300]))
        want["milk", " ".join(s)] = (best[1], -best[0]) if -best[0] >= 0.5 else (None, None)
    assert got == want


def test_replayed_calls_wait_longer_each_time(spark):
    at, good = dt.datetime(2025, 3, 1), '{"results": [{"idx": 0, "label": "pass", "reason": "r"}]}'
    bad = ["", "[]", good + ', "x": 1', '{"results": [1]}', '{"results": 3}']
    replies = [("a", 0, n, r, at + dt.timedelta(n)) for n, r in enumerate([bad[0], bad[2], good, bad[1]])]
    replies += [("b", 0, n, r, at) for n, r in enumerate([*bad, good])] + [("c", 0, 1, good, at)] + [("d", 0, 1, bad[3], at)]
    batches = spark.createDataFrame([(t, 0, 0, 0, "d", "c") for t in "abcde"], "search_term string, batch int, position int, idx int, description string, categories string")
    got = {r.search_term: (r.label, r.attempts, r.wait_seconds) for r in audit.replay_labeler(
        batches, spark.createDataFrame(replies, "search_term string, batch int, attempt int, reply string, received_at timestamp")).collect()}
    never = ("UNCLEAR", 5, 30)
    assert got == {"a": ("PASS", 3, 6), "b": never, "c": ("PASS", 1, 0), "d": never, "e": never}


def test_store_levels_fit_best(spark):
    import numpy as np

    draw = np.random.default_rng(3)
    stores = [f"s{i:02}" for i in range(12)]
    # Stores 0 to 5 form a chain, 6 to 9 share many products, 10 and 11 share none.
    sold = {f"chain{i}": stores[i:i + 2] for i in range(5)} | {f"p{i}": list(draw.choice(stores[6:10], 3, replace=False)) for i in range(40)}
    sold |= {"only10": ["s10"], "only11": ["s11"], "also11": ["s11"]}
    prices = [(s, p, float(draw.uniform(1, 9))) for p, where in sold.items() for s in where]
    at = dt.datetime(2025, 3, 1)
    rows = [(at.date().replace(month=m), s, "t", p, price * m, at) for s, p, price in prices for m in (3, 4)]
    rows += [(at.date(), "s10", "t", None, 5.0, at), (at.date(), "s10", "t", "free", 0.0, at), (at.date(), "s10", "t", "odd", math.nan, at)]
    schema = "snapshot_date date, location_id string, search_term string, product_id string, price double, ingestion_ts timestamp"
    got = {(r.month.month, r.location_id): r for r in store_levels.store_price_levels(spark.createDataFrame(rows + rows[:9], schema)).collect()}

    products = sorted(sold)
    system = np.zeros((len(prices), len(stores) + len(products)))
    for row, (s, p, _) in zip(system, prices):
        row[[stores.index(s), len(stores) + products.index(p)]] = 1
    number = np.linalg.lstsq(system, np.log([price for *_, price in prices]), rcond=None)[0][:len(stores)]
    groups = [range(6), range(6, 10), [10], [11]]
    assert len(got) == 24
    for members in groups:
        for i in members:
            want = 100 * np.exp(number[i] - np.mean(number[list(members)]))
            for month in (3, 4):
                r = got[month, stores[i]]
                assert r.store_group == stores[members[0]] and r.products == sum(s == stores[i] for s, *_ in prices)
                assert math.isclose(r.price_level, want, rel_tol=1e-9)
    assert store_levels.store_price_levels(spark.createDataFrame([], schema)).count() == 0


def test_stores_with_equal_prices_have_equal_levels(spark, monkeypatch):
    import random

    # Equal prices differ from their mean by rounding alone.
    draw = random.Random(5)
    at = dt.datetime(2025, 3, 1)
    rows = [(at.date(), f"s{i:02}", "t", f"p{p}", price, at) for p in range(60) for price in [draw.randint(100, 999) / 100]
            for i in draw.sample(range(20), draw.randint(2, 7))]
    schema = "snapshot_date date, location_id string, search_term string, product_id string, price double, ingestion_ts timestamp"
    monkeypatch.setattr(store_levels, "MAX_STEPS", 40)
    got = store_levels.store_price_levels(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 20 and {r.store_group for r in got} == {"s00"}
    assert all(math.isclose(r.price_level, 100, rel_tol=1e-12) for r in got)


@pytest.mark.parametrize("seed", range(3))
def test_search_priority_takes_the_best_term_each_time(spark, seed):
    import random

    draw = random.Random(seed)
    found = {f"t{i:02}": {f"p{draw.randint(0, 80)}" for _ in range(draw.randint(1, 14))} for i in range(30)}
    rows = [(draw.choice([t, f" {t.upper()} "]), p) for t, products in found.items() for p in products] + [("t00", None)]
    catalogue = [(t,) for t in [*found, "unused"]]
    got = {tuple(r) for r in coverage.search_term_priority(
        spark.createDataFrame(rows * 2, "search_term string, product_id string"), spark.createDataFrame(catalogue, "term string")).collect()}
    want, seen, left = {("unused", None, 0, 0)}, set(), dict(found)
    while left:
        best = min(left, key=lambda t: (-len(left[t] - seen), t))
        new = left.pop(best) - seen
        want.add((best, len(found) - len(left) if new else None, len(found[best]), len(new)))
        seen |= new
    assert got == want


def test_drift_names_missing_surplus_and_changed_rows(spark):
    day, at = dt.date(2025, 3, 1), dt.datetime(2025, 3, 1)

    def rows(*given):
        blank = dict.fromkeys(SILVER.names)
        return spark.createDataFrame([tuple((blank | {"snapshot_date": day, "location_id": "s", "ingestion_ts": at} | g).values()) for g in given], SILVER)

    same = {"search_term": None, "product_id": None, "price": math.nan, "term_tokens": ["a", None]}
    old = rows(same, {"search_term": "a", "product_id": "1", "price": 1.0}, {"search_term": "b", "product_id": "1"})
    new = rows(same, {"search_term": "a", "product_id": "1", "price": None, "bucket_key": "x"}, {"search_term": "b", "product_id": None})

    def drift(a, b):
        return {(r.search_term, r.product_id, r.difference, tuple(r.changed_columns), r.stored_ts is None, r.fresh_ts is None)
                for r in silver.silver_drift(a, b).collect()}

    changed = ("a", "1", "changed", ("price", "bucket_key"), False, False)
    assert drift(old, new) == {changed, ("b", "1", "surplus", (), False, True), ("b", None, "missing", (), True, False)}
    assert drift(new, old) == {changed, ("b", "1", "missing", (), True, False), ("b", None, "surplus", (), False, True)}
    assert drift(old, old) == set()
