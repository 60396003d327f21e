"""Spelling variants against comparing all words with one another. All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfline import session
from shelfline.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string, near int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain_variants(texts, min_length, min_count, times):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_comparing_all_words(spark):
    draw = random.Random(4)
    base = ["".join(draw.choices("abcdeéÉ", k=draw.randint(4, 7))) for _ in range(30)]
    texts = []
    for i, word in enumerate(base):
        texts.append(" ".join([word] * (30 + i)))
        for _ in range(6):
            at = draw.randrange(len(word))
            changed = word[:at] + draw.choice(["", "f", "ff", word[at] * 2]) + word[at + 1:]
            texts.append(f"{changed.upper()} " * 2 + "日本 " * draw.randint(0, 1) + f"{changed}." * draw.randint(0, 5))
    # A chain of forms, ties between them, and words that are equal in all but a very long part.
    texts += ["chainaaa " * 250, "chainaab " * 50, "chainabb " * 10, "chainbbb " * 2, "tiedxxa " * 20 + "tiedxxb " * 20 + "tiedxxc " * 3]
    texts += [None, "", " 12 _ ", ("y" * 40_000 + " ") * 11 + ("y" * 40_001 + " ") * 2, "Ünder × ünder ÷"]
    got = spelling_variants.spelling_variants(documents(spark, texts), 3, 2, 5).collect()
    assert {tuple(r) for r in got} == plain_variants(texts, 3, 2, 5)
    assert any(r.form and r.root != r.form for r in got) and len(got) > 60


def test_forms_are_never_broadcast(spark, capsys):
    # Spark expects as many forms as words, but there are about a hundred times more.
    words = spark.createDataFrame([("example", 9), ("exampel", 5), ("examples", 5)], "word string, n long")
    near = spelling_variants.near_words(session.staged(words, "words"))
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {(r.word, r.near) for r in near.collect()} == {("example", "examples"), ("examples", "example")}


def test_words_do_not_depend_on_other_scripts_in_the_text():
    text = "Ab ÀÉé×÷x don't\x85a\xa0b_c9d"
    own = [re.sub("[A-Z]", lambda m: m[0].lower(), w).encode() for w in re.findall("[A-Za-zÀ-ÿ]+", text)]
    assert spelling_variants.words_of(text.encode()) == own
    assert spelling_variants.words_of((text + " 日 ł€").encode()) == own


def test_no_words_give_no_rows(spark):
    assert spelling_variants.spelling_variants(documents(spark, [])).isEmpty()
    assert spelling_variants.spelling_variants(documents(spark, [None, "", "1 2 3"])).isEmpty()


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants.spelling_variants(documents(spark, []), times=1)
