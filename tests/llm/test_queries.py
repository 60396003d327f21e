"""The corpus queries over a small table, against plain statements of all they return. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from shelfline.llm import queries
from tests.llm.test_text_operations import plain_fingerprint

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    draw = random.Random(8)
    kinds = {"de": "abcdeü", "en": "fghijk", "fr": "lmnoéè"}
    rows = []
    for i in range(400):
        lang = list(kinds)[i % 3]
        text = " ".join("".join(draw.choices(kinds[lang], k=5)) for _ in range(draw.randint(1, 60)))
        rows.append((i, text, lang if i % 7 else None, ["a", "b", "c", "d", None][i % 5 if i % 2 else 0]))
    rows += [(1000, None, "de", "a"), (1001, "", None, None), (1002, " 12 + 34 ", "en", "e"), (1003, rows[5][1], "de", "a"),
             (1004, "Mail a.b@c.org, ip 10.0.0.300 or 10.0.0.3, card 4111 1111 1111 1111, call +49 (30) 12-345-67.", "en", "b"),
             (1005, "é😀 x@y.zz login: ab12cd34", None, "b"), (1006, "abcde " * 20_000, "de", "f")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    vectors = [(i, np.random.default_rng(i).normal(0, 1, 8).tolist()) for i in range(120)]
    vectors += [(150, None), (200, [1.0, None] * 4), (250, [0.0] * 8), (300, [float("inf")] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def documents(spark, root):
    return {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_tokens_are_those_of_the_tokenizer(spark, root):
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    got = {r.doc_id: r for r in queries.token_ids(spark, root).collect()}
    docs = documents(spark, root)
    for i in sorted(docs):
        ids = [*plain.encode(docs[i].text or "", add_special_tokens=False).ids, 2]
        assert tuple(got.pop(i))[:4] == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not got


def test_pieces_give_every_text_back(spark, root):
    got = {r.doc_id: r for r in queries.piece_ids(spark, root).collect()}
    assert {i: r.restored for i, r in got.items()} == {i: None if r.text is None else True for i, r in documents(spark, root).items()}
    assert all(r.n_tokens == len(r.ids) for r in got.values() if r.ids is not None)


def test_near_duplicates(spark, root):
    docs = documents(spark, root)
    prints = {i: plain_fingerprint(r.text) for i, r in docs.items()}
    group = {i: i for i in docs}
    for i in docs:
        for j in docs:
            if group[i] != group[j] and (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {tuple(r)[:3] for r in queries.near_duplicates(spark, root).select("doc_id", "fingerprint", "component_id").collect()}
    assert got == {(i, f"{prints[i]:016x}", group[i]) for i in docs}


def test_mix_has_its_weights(spark, root):
    docs, got = documents(spark, root), {r.doc_id: r for r in queries.mix_sources(spark, root).collect()}
    sizes = {i: len(re.findall(WORD, r.text or "")) for i, r in docs.items()}
    sources = sorted({r.source for r in docs.values()}, key=lambda s: (s is None, s or ""))
    held = {s: sum(sizes[i] for i, r in docs.items() if r.source == s) for s in sources}
    weight = {s: [1, 2, 3][k % 3] for k, s in enumerate(sources)}
    total, full, target = sum(held.values()), set(), {}
    while True:  # what exceeds three times a source is shared again among the others
        left = total - sum(3 * held[s] for s in full)
        open_weight = sum(weight[s] for s in sources if s not in full)
        target = {s: 3 * held[s] if s in full else left * weight[s] / open_weight for s in sources}
        above = {s for s in sources if target[s] > 3 * held[s] + 1e-9}
        if not above:
            break
        full |= above
    taken = dict.fromkeys(sources, 0)
    for i, r in got.items():
        assert (r.size, r.source_size) == (sizes[i], held[docs[i].source]) and math.isclose(r.target, target[docs[i].source], abs_tol=1e-6)
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[docs[i].source] += r.taken
    assert len(got) == len(docs) and len({round(target[s] / held[s], 6) for s in sources if held[s]}) > 2
    assert all(abs(taken[s] - target[s]) <= 60 for s in sources if s != "f")


def test_languages_are_learned_from_the_other_documents(spark, root):
    docs, got = documents(spark, root), {r.doc_id: r for r in queries.languages(spark, root).collect()}
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {1000, 1001, 1002}
    held = [r.lang_pred == ["de", "en", "fr"][i % 3] for i, r in got.items() if r.held_out and i < 400]
    assert sum(held) >= 0.95 * len(held) and all(0 <= r.score <= 1 for r in got.values())


def test_highest_products_in_whole_numbers(spark, root):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in table.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, queries.exact_neighbours(spark, root).collect())) == sorted(want)


def test_personal_data_report(spark, root):
    got = {r.doc_id: r for r in queries.personal_data_report(spark, root).collect()}
    text = documents(spark, root)[1004].text
    at = {k: f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in [
        ("email", "a.b@c.org"), ("ip", "10.0.0.3,"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 12-345-67")]}
    at["ip"] = f"ip:{text.index('10.0.0.3,')}:{text.index('10.0.0.3,') + 8}"
    spans = ",".join(at.values())
    assert tuple(got[1004]) == (1004, 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert got[1005].spans == "email:3:9,account:17:25" and got[1005].base_sha256 == hashlib.sha256(b"email:3:9").hexdigest()
    assert tuple(got[1000]) == (1000, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "") and len(got) == 407
