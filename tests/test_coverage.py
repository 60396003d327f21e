"""Coverage audit laws and the accuracy of the approximate counts."""

from __future__ import annotations

from shelfline.plans import queries
from tests.conftest import data_root


def test_gap_sets_are_disjoint_and_add_up(spark):
    root = data_root("sf0.01")
    missing = {r.term for r in queries.terms_missing_from_silver(spark, root).collect()}
    never = {r.term for r in queries.terms_never_collected(spark, root).collect()}
    inb = {r.term for r in queries.terms_in_bronze(spark, root).collect()}
    s = queries.coverage_summary(spark, root).first()
    assert not (missing & never) and missing <= inb and missing and never
    assert s.in_bronze + s.never_collected == s.catalogue_terms


def test_approximate_counts_within_five_percent(spark):
    root = data_root("sf0.1")
    exact = queries.coverage_summary(spark, root).first()
    approx = queries.approx_coverage_summary(spark, root).first()
    for col in ("bronze_terms", "silver_terms"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col], col
    for col in ("catalogue_terms", "in_bronze", "missing_from_silver", "never_collected"):
        assert approx[col] == exact[col]


def test_coverage_listing_is_cut_and_numbered(spark):
    rows = queries.coverage_listing(spark, data_root("sf0.01")).collect()
    by_list: dict[str, list] = {}
    for r in rows:
        by_list.setdefault(r.list, []).append(r)
    for name, items in by_list.items():
        items.sort(key=lambda r: r.number)
        assert [r.number for r in items] == list(range(1, len(items) + 1))
        assert [r.term for r in items] == sorted(r.term for r in items)
        assert len(items) == min(500, items[0].total)
