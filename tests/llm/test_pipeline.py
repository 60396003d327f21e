"""The whole pipeline over a small table with odd rows. All texts are made up for the test."""

from __future__ import annotations

import tempfile

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    said = "The {0} of {0} and a small {1} is in the house of {1}, {0} said."
    rows = [(i, said.format(f"w{i}x{i % 7}", f"v{i * 37}"), ["en", None][i % 2], f"s{i % 2}", 1, i) for i in range(60)]
    rows += [(100, None, None, None, None, 1), (101, "12 34", "en", "s0", 5, 1), (102, rows[3][1], "en", "s1", 1, 1),
             (103, "Write to some.one@mail.example.org about the house.", "en", None, 1, 1)]
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found int").write.parquet(
        f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not {100, 101} & set(kept[0]) and len(kept[0]) == 62
    assert 102 not in kept[1] and 3 in kept[1]
    assert kept[2][103] == "Write to <EMAIL> about the house."
    out = corpus_pipeline.run(spark, folder)
    assert out.where("n_tokens > 0").count() == out.count() > 0
