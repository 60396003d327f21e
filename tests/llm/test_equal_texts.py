"""Exact duplicates against grouping the texts in memory. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from shelfline.llm import exact_dedup

SCHEMA = "doc_id long, text string, keep_id string, print string, block string, text_sha256 int"


def documents(spark, rows):
    """Documents with further columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z", 0) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("count", [1, 2, 7, 5000])
def test_golomb_codes_give_the_numbers_back(count):
    draw = np.random.default_rng(count)
    for top in (count, 10 * count, 1 << 40):
        values = np.sort(draw.choice(min(top, 1 << 20), count, replace=False).astype(np.int64)) * max(1, top >> 20)
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values), count) == values).all()


def test_sorted_fingerprints_take_fewer_bytes_than_plain_ones():
    values = np.unique(np.random.default_rng(1).integers(0, 64 * 10_000, 10_000))
    assert len(exact_dedup.golomb_encode(values)) < 1.5 * len(values)


def test_groups_match_grouping_in_memory(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OWNED", 100)  # several owners
    texts = [None, "", " ", "a  b", "a\tb", "a b", " a b", "a b", "A b", "x" * 300_000, "x" * 300_000, "é\n\r\fé"]
    texts += ["many copies"] * 400 + [f"text {i % 150}" for i in range(200)]
    rows = list(enumerate(texts)) + [(3, "a b"), (700, "a b"), (700, "a b"), (None, "a b"), (None, "only null ids")]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = exact_dedup.equal_texts(documents(spark, rows).repartition(6)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_texts_with_one_fingerprint_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SPACE", 0)  # a single possible fingerprint, so that all texts are suspected
    got = exact_dedup.equal_texts(documents(spark, [(1, "a"), (2, "b"), (3, "a"), (4, "c")])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1)}


def test_no_documents_give_no_rows(spark):
    assert exact_dedup.equal_texts(documents(spark, [])).isEmpty()
