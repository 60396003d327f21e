"""Operations on texts against plain versions of the same rules. All texts are made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfline.llm import domain_score, language_id, personal_data, piece_tokens, sentence_dedup, simhash, source_mixing, token_files
from shelfline.session import fresh_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size string, block int, run int"


def documents(spark, texts, ids=None):
    """Documents with further columns whose names clash with those the operations use inside."""
    rows = [(i, t, "en", f"s{i % 3}" if i is not None and i % 4 else None, len(t or ""), "x", "y", 1, 2)
            for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


def words(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


ODD = [None, "", " \n ", "one", "two words", "é ñ 日本 😀", "x" * 50_000, "a b " * 20_000, "same text here", "same text here"]


def plain_fingerprint(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_all_pairs(spark):
    base = words(60, 1).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 60, 2)]
    texts = [t for t in ODD if t is None or len(t) < 1000] + near + [words(30, s) for s in range(5)] + near[:3]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_join_exactly_what_lies_within_the_distance(spark, bits):
    prints = [0, 1, 3, 7, 15, 1 << 62, -1, -2, -4, 255]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), bits).collect()
    close = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) % 2**64).bit_count() <= bits}
    assert {frozenset((r.a, r.b)) for r in links} <= close

    def reach(start, pairs):
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            new = {x for p in pairs if at in p for x in p} - seen
            seen, todo = seen | new, todo + list(new)
        return seen

    linked = {frozenset((r.a, r.b)) for r in links}
    assert all(reach(p, linked) == reach(p, close) for p in prints)


def test_repeated_passage_stays_where_it_is_first(spark):
    passage = ". ".join(words(9, s) for s in range(6)) + ". "
    texts = [words(20, 50) + ". " + passage + words(20, 51) + ".", words(20, 52) + ". " + passage + words(20, 53) + ".",
             words(40, 54) + ".", None, "", passage]
    rows = {r.doc_id: r for r in sentence_dedup.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 2, 3, 4)] == [texts[i] for i in (0, 2, 3, 4)]
    assert rows[1].text == words(20, 52) + ". " + words(20, 53) + "." and rows[1].removed_sentences == 6
    assert rows[5].text == ""


def test_token_files_hold_every_text(spark):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t for t in ODD if t is None or len(t) < 1000] + [words(3000, s) + ".\nEnd, of it" for s in range(4)] + ["a  b\t\tc \n\n d\xa0 e..., f"]
    path = fresh_path(spark, "token-test")
    parts = token_files.write_token_files(documents(spark, texts).repartition(3), path, name, end_id=2, sequence_length=128)
    got = token_files.read_documents(spark, path, parts).orderBy("doc_id").collect()
    start, plain = 0, Tokenizer.from_file(name)
    for row, text in zip(got, texts, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed))
        start += len(ids)
    batch = next(iter(token_files.open_part(path, 0, "ids")))
    assert batch.schema.field("ids").type.list_size == 128 and batch.column("mask")[0].as_py()[0]


def test_any_sequence_is_read_by_its_number(spark):
    path, length = fresh_path(spark, "token-test"), 4
    texts = ["one two three four five. " * n for n in (1, 3000, 2, 900, 0)]
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = token_files.write_token_files(documents(spark, texts).coalesce(1), path, name, end_id=2, sequence_length=length).collect()
    for part, tokens in parts:
        batches = list(token_files.open_part(path, part, "ids"))
        assert all(b.num_rows == token_files.BATCH_SEQUENCES for b in batches[:-1])
        every = [row for b in batches for row in b.to_pylist()]
        sequences = token_files.PartSequences(path, part)
        for k in {0, 1, 511, 512, 1025, len(every) // 2, len(every) - 1} & set(range(len(every))):
            ids, mask = sequences[k]
            assert (ids.tolist(), mask.tolist()) == (every[k]["ids"], every[k]["mask"])
        assert len(every) == -(-tokens // length)
        for wrong in (-1, len(every), len(every) + 5000):
            with pytest.raises(IndexError):
                sequences[wrong]


def test_pieces_restore_texts_and_score_best(spark):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    name = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + ["a▁b ▁", "  two  blanks ", "line\n\n line\t"]
    ids = documents(spark, texts).select("doc_id", "text", piece_tokens.encode_pieces(F.col("text"), name).alias("ids"))
    rows = ids.withColumn("back", piece_tokens.decode_pieces(F.col("ids"), name)).collect()
    assert all(r.back == r.text for r in rows)
    # The library searches the same way when it is told that the scores are those of single pieces.
    proto = model_pb2.ModelProto()
    proto.ParseFromString(open(name, "rb").read())
    proto.trainer_spec.model_type = 1
    library, own = SentencePieceProcessor(model_proto=proto.SerializeToString()), piece_tokens.PieceModel(name)

    def total(found):
        return sum(library.get_score(i) for i in found)

    for word in words(200, 7).split() + ["hello", "tokenization", "Wörter"]:
        assert total(own.encode(word).tolist()) == total(library.nbest_encode_as_ids(word, 1)[0])


def test_mix_meets_its_targets(spark):
    rows = [(i, words(1 + i % 40, i), ["a", "a", "a", "a", "b", None][i % 6]) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, "x y", "c"), (9001, None, "c"), (9002, "", "d")], "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs, [1.0, 2.0, 3.0]).withColumn("taken", F.col("copies") * F.col("size"))
    got = mixed.collect()
    assert len(got) == 3003 and max(r.copies for r in got) <= 3
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.mix_sources(docs.repartition(7), [1.0, 2.0, 3.0])
                                               .withColumn("taken", F.col("copies") * F.col("size")).collect()))
    source_of = {r.doc_id: r.source for r in docs.collect()}
    sources = {source_of[r.doc_id]: (r.target, r.source_size) for r in got}
    taken = dict.fromkeys(sources, 0)
    for r in got:
        taken[source_of[r.doc_id]] += r.taken
    total = sum(r.size for r in got)
    assert abs(sum(t for t, _ in sources.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - t) <= 40 and t <= 3 * size + 1e-6 for s, (t, size) in sources.items())


def test_a_long_document_does_not_move_its_source_off_target(spark):
    rows = [(i, "w " * (10 + i % 30), "ab"[i % 2]) for i in range(4000)] + [(5000, "w " * 5000, "a"), (5001, "w " * 5000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2, 3):
        got = source_mixing.mix_sources(docs, [1.0, 2.0], seed=seed).groupBy("source_size", "target").agg(
            F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()
        assert got and all(abs(r.taken - r.target) <= 40 for r in got)


def test_personal_data_matches_plain_patterns(spark):
    def plain(text):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if max(map(int, m[0].split("."))) <= 255]
        out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                if 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and personal_data.passes_luhn(d)]
        return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                      if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]

    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices(draw.choice(["a@.b-1 ", "0123. ", "+12 ().-3", "0129 -"]), k=draw.randint(1, 40)))
        assert personal_data.find_personal_data(text) == plain(text)
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    texts = ["mail a.b@c.org now", None, "", 'login: ab12cd34 and ftp://me:pw1@host/x', "no data here"]
    rows = documents(spark, texts).select("doc_id", personal_data.redact_personal_data(F.col("text")).alias("t"),
                                          F.size(personal_data.personal_data_spans(F.col("text"))).alias("n")).orderBy("doc_id").collect()
    assert [r.t for r in rows] == ["mail <EMAIL> now", None, "", "login: <ACCOUNT> and <URL>", "no data here"]
    assert [r.n for r in rows] == [1, 0, 0, 2, 0]


@pytest.mark.parametrize("text, clean", [
    # All numbers are made up for the test or public examples.
    ("my account no. 12-345, thanks", "my account no. <ACCOUNT>, thanks"),
    ("account number 12345678", "account number <ACCOUNT>"),
    ("passport AB1234567.", "passport <ACCOUNT>."),
    ("IBAN: DE89 3704 0044 0532 0130 00 is mine", "IBAN: <ACCOUNT> is mine"),
    ("User ID: ab12cd34", "User ID: <ACCOUNT>"),
    ("on account of 12345 people, an account in 2024", "on account of 12345 people, an account in 2024"),
])
def test_identifiers_after_a_cue(text, clean):
    assert personal_data.redact(text) == clean


@pytest.mark.parametrize("cue", personal_data._CUES + ["http://", "@", "+", ""])
def test_very_long_numbers_take_no_longer_than_other_texts(cue):
    start = time.perf_counter()
    for text in (f"{cue} " + "1" * 10_000 + "a", f"{cue}: " + "12 " * 5_000 + "a", f"{cue}=DE89" + "1a-" * 5_000, f"{cue} " + "1." * 5_000):
        personal_data.find_personal_data(text)
    assert time.perf_counter() - start < 4


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "abcde", "bb": "fghij", "cc": "éèñüß"}
    rows = [(i, " ".join("".join(random.Random(f"{i}{k}").choices(letters + "xyz", k=6)) for k in range(20)), lang)
            for i, (lang, letters) in enumerate(list(kinds.items()) * 80)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", "aa"), (902, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id % 5 <> 1"))
    found = docs.select("doc_id", "lang", language_id.predict_language(F.col("text"), model).alias("f")).collect()
    held = [r.f.lang == r.lang for r in found if r.doc_id < 900 and r.doc_id % 5 == 1]
    assert sum(held) > 0.95 * len(held) and all(0 <= r.f.score <= 1 for r in found)
    assert {r.doc_id: r.f.lang for r in found if r.doc_id in (900, 901)} == {900: "und", 901: "und"}


def plain_scores(texts, targets):
    """Losses per word of each text by both models, counted anew from all other texts for each one."""
    tokens = [[None, *(text or "").split()] for text in texts]

    def loss(i, model):
        others = [t for j, t in enumerate(tokens) if j != i and j in model]
        one, two = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
        n = sum(len(t) - 1 for t in others)
        total = 0
        for before, word in zip(tokens[i], tokens[i][1:]):
            by_word = one[word] / max(n, 1)
            by_pair = two[before, word] / one[before] if one[before] else by_word
            total -= math.log2(0.4 * by_pair + 0.5 * by_word + 0.1 * 2**-20)
        return total / (len(tokens[i]) - 1)

    return [(len(t) - 1, *((loss(i, targets), loss(i, range(len(texts)))) if t[1:] else (None, None))) for i, t in enumerate(tokens)]


def test_scores_match_plain_models(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab cd ef gh é ij kl mn".split(), k=rng.randint(1, 40))) for _ in range(80)]
    texts += [texts[0], texts[0], "once only words", "ab " * 30_000, None, "", " \n", "a\tb\x0bc  d "]
    targets = {i for i in range(len(texts)) if i % 3 == 0}
    docs = documents(spark, texts)
    named = spark.createDataFrame([(i,) for i in [*targets, *targets, 12345, None]], "doc_id long")
    for pack_bytes in (1 << 20, 5000):
        found = {r.doc_id: r for r in domain_score.score_texts(docs, named, pack_bytes=pack_bytes).collect()}
        assert len(found) == len(texts)
        for i, (n, target, background) in enumerate(plain_scores(texts, targets)):
            assert found[i].n_tokens == n
            assert (found[i].target_loss, found[i].background_loss) == pytest.approx((target, background)), i
            assert found[i].score == (None if target is None else pytest.approx(background - target))


def test_scores_prefer_target_texts_without_their_own_words(spark):
    known = words(40, 1).split()
    drawn = [" ".join(random.Random(i).choices(known, k=30)) for i in range(64)]
    rows = [(i if i < 60 else None, text if i % 2 else text.upper()) for i, text in enumerate(drawn)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pack", F.lit(1)).withColumn("bucket", F.lit(2))
    found = domain_score.score_texts(docs, docs.where("doc_id % 4 = 1")).collect()
    assert len(found) == 64
    scores = {r.doc_id: r.score for r in found if r.doc_id is not None}
    assert min(scores[i] for i in range(1, 60, 2)) > max(scores[i] for i in range(0, 60, 2))


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_path(spark, "no-tokens")
    assert token_files.read_documents(spark, path, token_files.write_token_files(none, path, name, 2)).isEmpty()
    assert simhash.near_duplicates(none).isEmpty()
    assert sentence_dedup.remove_repeated_passages(none).isEmpty()
    assert source_mixing.mix_sources(none, [1.0]).isEmpty()
    assert domain_score.score_texts(none, none).isEmpty()
    model = language_id.train_language_model(none)
    assert none.select(language_id.predict_language(F.col("text"), model)).isEmpty()
    unlabelled = documents(spark, ["some text", None]).select(language_id.predict_language(F.col("text"), model).alias("f"))
    assert [tuple(r.f) for r in unlabelled.collect()] == [("und", 0.0)] * 2
    assert none.select(personal_data.personal_data_spans(F.col("text")), piece_tokens.encode_pieces(F.col("text"), name)).isEmpty()
