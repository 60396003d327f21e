"""One function per corpus job, each over the tables ``{root}/{name}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (domain_score, exact_dedup, exact_search, language_id, partition_search, personal_data, piece_tokens,
                           sentence_dedup, simhash, source_mixing, token_files)
from shelfline.llm.cells import finite_vectors
from shelfline.llm.columns import small_batches
from shelfline.session import fresh_path

END_OF_TEXT = 2
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
BASE_KINDS = ["email", "ip", "card", "phone"]


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers, which TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    small_batches(spark)
    return _table(spark, root, "documents")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return sentence_dedup.remove_repeated_passages(_documents(spark, root))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token sequences, then read back each one's place, length and checksum."""
    path = fresh_path(spark, "token-files")
    parts = token_files.write_token_files(_documents(spark, root), path,
                                          tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_documents(spark, path, parts)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    found = _documents(spark, root).select("doc_id", piece_tokens.encode_and_restore(
        F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").alias("n_tokens"), "found.restored")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the smallest document that near copies lead to."""
    found = simhash.near_duplicates(_documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    mixed = source_mixing.mix_sources(_documents(spark, root), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document resembles the good, harmless ones than the whole corpus."""
    good = _table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    return domain_score.score_texts(_documents(spark, root), good)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in whole numbers."""
    vectors = finite_vectors(_table(spark, root, "embeddings"), "vec_id", "embedding")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return exact_search.top_products(whole, whole.where("vec_id % 50 = 0"), 5)


def near_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Five near neighbours by cosine of every fiftieth embedding."""
    vectors = finite_vectors(_table(spark, root, "embeddings"), "vec_id", "embedding")
    return partition_search.nearest_by_partitions(vectors, vectors.where("vec_id % 50 = 0"), 5)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """What personal data every document holds and where."""
    found = _documents(spark, root).select("doc_id", personal_data.personal_data_spans(F.col("text")).alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def equal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text up to white space, and which one of them stays."""
    return exact_dedup.equal_texts(_documents(spark, root))
