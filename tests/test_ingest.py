"""Responses, scrapes, baskets, coverage and audit on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfline.operators import audit, basket, catalog, coverage, summaries
from shelfline.schemas import (
    API_RESPONSES,
    BASKET_SPECS,
    LABEL_REPLIES,
    RETAILER_TARGETS,
    SCRAPE_RUNS,
    SCRAPED_RECORDS,
    TERM_BUCKETS,
)
from shelfline.sources import responses as resp
from shelfline.sources.scraped import conform_scraped

T0 = dt.datetime(2025, 3, 8, 23, 59, 0)


def product(pid, items=None, categories=None, temp="Frozen", snap=True, info=None, desc="Thing"):
    p = {"productId": pid, "description": desc, "snapEligible": snap,
         "temperature": {"indicator": temp}, "itemInformation": info,
         "items": items if items is not None else [{"price": {"regular": 2.0, "promo": 0.0}, "size": "1 lb"}]}
    if categories is not None:
        p["categories"] = categories
    return p


def response(rid, run, status, body, endpoint="search", term="peas", loc="0000000A", pid=None, ts=T0):
    return (rid, run, endpoint, loc, term if endpoint == "search" else None, pid, status,
            body if isinstance(body, str) else json.dumps(body), ts)


def test_status_rules_and_odd_payloads(spark):
    rows = [
        response(1, 1, 200, {"data": [product("a", items=[]), product("b", info=None)]}),
        response(2, 1, 503, {"data": [product("c")]}),
        response(3, 1, 200, {"meta": {}}),
        response(4, 1, 200, "not json"),
        response(5, 1, 200, {"data": []}, ts=T0 + dt.timedelta(minutes=5)),
        response(6, 2, 200, {"data": [product("d")]}),
        response(7, 2, 401, {"errors": {}}),
    ]
    df = spark.createDataFrame(rows, API_RESPONSES)
    flat = {r.product_id: r for r in resp.flatten_listings(resp.explode_responses(df)).collect()}
    assert set(flat) == {"a", "b"}
    assert flat["a"].price is None and flat["a"].size is None and flat["a"].categories == ""
    assert flat["b"].gross_weight is None and flat["b"].price == 2.0
    assert flat["a"].snapshot_date == dt.date(2025, 3, 8) and flat["a"].ingestion_ts == T0
    assert [r.run_id for r in resp.failed_runs(df).collect()] == [2]
    summary = {r.run_id: r for r in summaries.ingest_summary(df).collect()}
    assert summary[1].hits == 2 and summary[1].server_errors == 1 and not summary[1].failed
    assert summary[2].failed and summary[2].hits == 0 and not summary[2].empty


def test_effective_price(spark):
    def details(rid, status, body):
        return response(rid, 1, status, body, endpoint="details", pid=f"p{rid}")
    rows = [
        details(1, 200, {"data": product("x", items=[{"price": {"regular": 0.0, "promo": 2.5}}])}),
        details(2, 200, {"data": product("x", items=[{"price": {"regular": 0.0}}])}),
        details(3, 200, {"data": product("x", items=[{"price": {"regular": 3.0, "promo": 1.0}}])}),
        details(4, 200, {"data": product("x", items=[{"price": None}])}),
        details(5, 200, ""),
        details(6, 503, {"data": product("x")}),
        details(7, 200, {"data": product("x", items=[])}),
    ]
    got = {r.response_id: r.price for r in resp.effective_price(spark.createDataFrame(rows, API_RESPONSES)).collect()}
    assert got == {1: 2.5, 2: None, 3: 3.0, 4: None, 5: None, 6: None, 7: None}


def test_spec_check_order_and_counts(spark):
    hits = [product("ok", categories=["Frozen Foods"], temp="Frozen", snap=True),
            product("cat", categories=["Frozen Foods, Desserts"], temp="Frozen", snap=True),
            product("temp", categories=["Frozen Foods"], temp="Cool", snap=True),
            product("snap", categories=["frozen  foods"], temp="Refrigerated or Frozen", snap=None)]
    df = spark.createDataFrame([response(1, 1, 200, {"data": hits}, term="peas")], API_RESPONSES)
    specs = spark.createDataFrame([("cp1", "peas", "FROZEN foods", "FROZEN", True)], BASKET_SPECS)
    cands = basket.spec_candidates(resp.explode_responses(df), specs)
    assert [r.raw_product_id for r in basket.filter_by_spec(cands).collect()] == ["ok"]
    reasons = {r.raw_product_id: r.reason for r in basket.spec_rejections(cands).collect()}
    assert reasons == {"cat": "category", "temp": "temperature", "snap": "snap"}
    s = basket.spec_ingest_summary(cands).first()
    assert (s.candidates, s.inserted, s.rejected, s.candidates_per_request) == (4, 1, 3, 4.0)


def test_basket_price_snapshot(spark):
    rows = [
        response(1, 1, 200, {"data": [product("top"), product("second")]}, term="peas"),
        response(1, 1, 200, {"data": [product("top"), product("second")]}, term="peas"),
        response(2, 1, 200, {"data": []}, term="corn"),
        response(3, 1, 200, {"data": product("top", items=[{"price": {"regular": 0.0, "promo": 1.5}}])},
                 endpoint="details", pid="top"),
    ]
    specs = spark.createDataFrame([("cp1", "peas", "x", "FROZEN", True), ("cp2", "corn", "x", "FROZEN", True)],
                                  BASKET_SPECS)
    out = basket.basket_price_snapshot(spark.createDataFrame(rows, API_RESPONSES), specs).collect()
    assert len(out) == 1 and out[0].product_id == "top" and out[0].price == 1.5
    assert out[0].categories is None and out[0].raw is None and out[0].raw_details is not None


def test_conform_scraped_keeps_text_and_parses_times(spark):
    recs = [(1, "shop", "00501", None, "  PEAS ", None, "2 for $5.00", None, None, "2025-05-30T23:57:36.000000+02:00"),
            (1, "shop", "00501", "Veg", "peas", "Peas", "", "u", "S", "2025-05-30 10:00:00"),
            (1, "shop", "00501", "Veg", "peas", "Peas", None, "u", "S", ""),
            (9, "shop", "00501", "Veg", "peas", "Peas", None, "u", "S", None)]
    runs = [(1, "shop", "00501", "shop_00501_2025-05-30", dt.datetime(2025, 5, 30, 23, 0), "success")]
    out = conform_scraped(spark.createDataFrame(recs, SCRAPED_RECORDS), spark.createDataFrame(runs, SCRAPE_RUNS))
    got = out.orderBy("price").collect()
    assert len(got) == 3
    first = [r for r in got if r.price == "2 for $5.00"][0]
    assert first.search_term == "  PEAS " and first.category == "" and first.product_name == ""
    assert first.scraped_at == dt.datetime(2025, 5, 30, 21, 57, 36) and first.store_name is None
    assert json.loads(first.raw)["name"] is None and first.snapshot_date == dt.date(2025, 5, 30)
    assert sorted(str(r.scraped_at) for r in got)[0] == "2025-05-30 10:00:00"


def test_pending_collections(spark):
    targets = spark.createDataFrame([("shop", ["1", "1", ""]), ("shop", ["2"]), ("none", [])], RETAILER_TARGETS)
    runs = spark.createDataFrame([(1, "shop", "1", "k", dt.datetime(2025, 3, 3, 23, 0), "failure")], SCRAPE_RUNS)
    got = summaries.pending_collections(targets, runs, "2025-03-03", "2025-03-04").collect()
    keys = sorted(r.run_key for r in got)
    assert keys == ["shop_1_2025-03-04", "shop_2_2025-03-03", "shop_2_2025-03-04",
                    "shop__2025-03-03", "shop__2025-03-04"]


def test_catalog_last_bucket_wins_and_padded_terms_are_never_collected(spark):
    buckets = spark.createDataFrame([("a", 0, ["Bolt", None, ""], ["nut"]), ("b", 1, None, ["  bolt  "])],
                                    TERM_BUCKETS)
    got = {r.search_term_norm: (r.bucket_key, r.first_position) for r in catalog.term_catalog(buckets).collect()}
    assert got == {"bolt": ("b", 0), "nut": ("a", 3)}
    bronze = spark.createDataFrame([(" bolt",), ("nut",), (None,), ("  ",)], "search_term string")
    cat = coverage.catalogue_terms(buckets)
    never = [r.term for r in coverage.terms_never_collected(cat, coverage.layer_terms(bronze)).collect()]
    assert never == ["bolt"]


def test_reconcile_labels(spark):
    batches = spark.createDataFrame(
        [("peas", 0, 0, 0, "a", ""), ("peas", 0, 1, 1, "b", ""), ("peas", 0, 2, 2, "c", ""),
         ("corn", 0, 0, 0, "x", "")],
        "search_term string, batch int, position int, idx int, description string, categories string")
    # Replies are made up for the test.
    good = {"results": [{"idx": 0, "label": " pass ", "reason": "ok"}, {"idx": 1, "label": "maybe", "reason": ""},
                        {"idx": 0, "label": "fail", "reason": "second look"}, {"idx": 99999, "label": "PASS"}]}
    replies = spark.createDataFrame([
        ("peas", 0, 1, "not json", T0), ("peas", 0, 2, json.dumps(good), T0 + dt.timedelta(hours=1)),
        ("corn", 0, 1, '{"status": "error"}', T0)], LABEL_REPLIES)
    got = {(r.search_term, r.idx): (r.label, r.reason) for r in audit.reconcile_verdicts(batches, replies).collect()}
    assert got[("peas", 0)] == ("FAIL", "second look")
    assert got[("peas", 1)] == ("UNCLEAR", "Invalid label returned")
    assert got[("peas", 2)] == ("UNCLEAR", "Missing idx in model output")
    assert got[("corn", 0)][0] == "UNCLEAR"


def test_failing_labeler_gives_unclear_batches(spark):
    batches = spark.createDataFrame([("peas", 0, i, i, f"d{i}", "") for i in range(3)],
                                    "search_term string, batch int, position int, idx int, description string, categories string")
    calls = []

    def broken(term, rows):
        calls.append(term)
        raise TimeoutError("no answer")

    out = audit.label_batches(batches, broken, attempts=5, first_wait=0).collect()
    assert len(out) == 3 and {r.label for r in out} == {"UNCLEAR"}
    assert {r.reason for r in out} == {"TimeoutError"} and {r.attempts for r in out} == {5}


def test_word_labeler_flags_substring_matches(spark):
    batches = spark.createDataFrame([("oat milk", 0, 0, 0, "Goat Milk", ""), ("oat milk", 0, 1, 1, "Oat Milk 1L", "")],
                                    "search_term string, batch int, position int, idx int, description string, categories string")
    got = {r.idx: r.label for r in audit.label_batches(batches, audit.word_labeler).collect()}
    assert got == {0: "FAIL", 1: "PASS"}


def test_price_text_parsing(spark):
    from shelfline.sources.scraped import parse_price_text

    texts = ["$3.49", "3.49", " 2 for $5.00 ", "$2.99/lb", "$12.99/LB", "", None, "sale", "3 for 10"]
    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = [tuple(r) for r in df.select(*parse_price_text("price")).collect()]
    assert got == [(1, 3.49, "each", 3.49), (1, 3.49, "each", 3.49), (2, 5.0, "each", 2.5),
                   (1, 2.99, "lb", 2.99), (1, 12.99, "lb", 12.99), (None, None, None, None),
                   (None, None, None, None), (None, None, None, None), (3, 10.0, "each", 10.0 / 3)]


def test_replies_with_trailing_text_or_odd_elements_are_unusable(spark):
    # Replies made up for the test.
    batches = spark.createDataFrame([(t, 0, 0, 0, "d", "") for t in ("ok", "tail", "odd")],
                                    "search_term string, batch int, position int, idx int, description string, categories string")
    good = json.dumps({"results": [{"idx": 0, "label": " pass ", "reason": "fits"}]})
    replies = spark.createDataFrame([
        ("ok", 0, 1, good, T0), ("tail", 0, 1, good + " trailing", T0),
        ("odd", 0, 1, '{"results": ["x", {"idx": 0, "label": "PASS"}]}', T0)], LABEL_REPLIES)
    got = {r.search_term: r.label for r in audit.reconcile_verdicts(batches, replies).collect()}
    assert got == {"ok": "PASS", "tail": "UNCLEAR", "odd": "UNCLEAR"}


def test_labeler_is_asked_again_after_growing_waits(monkeypatch):
    import pandas as pd

    waits, answers = [], iter(["no json", '{"results": [1]}', '{"results": []}'])
    monkeypatch.setattr(audit.time, "sleep", waits.append)
    batch = pd.DataFrame({"search_term": ["peas"], "batch": [0], "idx": [0], "description": ["d"], "categories": [""]})
    asked = audit.ask_labeler(batch, lambda term, rows: next(answers), attempts=5, first_wait=2.0)
    assert waits == [2.0, 4.0] and asked["attempts"].tolist() == [3]


def test_scraped_times_parse_in_any_session_zone(spark):
    from shelfline.sources.scraped import parse_scraped_at

    want = {"2025-03-03T10:00:00.123456": 1740996000123456, "2025-03-03 10:00:00+02:00": 1740988800000000,
            "2025-03-03T10:00:00+0200": 1740988800000000, "2025-03-03T10:00": 1740996000000000,
            "2025-03-03": 1740960000000000, "2025-03-03T10:00:00Z": 1740996000000000, "": None, "soon": None, "10:00": None}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", F.unix_micros(parse_scraped_at("t")))
        assert dict(map(tuple, rows.collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
