"""Raw documents to training ids, in five stages.

Each stage works on all documents that its predecessor kept and, but for the last,
returns the columns of documents. ``run`` writes every stage's result to the
shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import language_id, personal_data, piece_tokens, simhash, source_mixing
from shelfline.llm.columns import free_name, small_batches
from shelfline.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from shelfline.session import staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (no text or no letter) and fill in missing languages.

    No other text is rejected, however unsure its language is. Without any labelled text, missing languages stay missing.
    """
    small_batches(spark)
    if docs.where(F.col("lang").isNotNull() & language_id.has_letter(F.col("text"))).isEmpty():
        return docs.where(language_id.has_letter(F.col("text")))
    model = language_id.train_language_model(docs)
    found = free_name(docs, "found")
    judged = docs.withColumn(found, language_id.predict_language(F.col("text"), model)["lang"])
    kept = judged.where(F.col(found) != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", found)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents with a null id are kept. Equal rows with one id are one document and stay together.
    """
    small_batches(spark)
    found = simhash.near_duplicates(docs)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind. Null and empty texts stay as they are."""
    small_batches(spark)
    clean = docs.withColumn("text", personal_data.redact_personal_data(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources have the target weights.

    Rows with the same id are taken equally often; rows with a null id are taken once.
    """
    mixed = source_mixing.mix_sources(docs, SOURCE_WEIGHTS)
    copies = mixed.where("doc_id is not null").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    copies = copies.select("mixed_id", F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")).alias("turns"))
    turn = free_name(docs, "turn")
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(
        copies, F.col("doc.doc_id") == F.col("mixed_id"), "left")
    taken = F.when(F.col("mixed_id").isNull(), F.array(F.lit(1))).otherwise(F.col("turns"))
    return joined.select("doc", F.explode(taken).alias(turn)).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document in the mix: null for a null text, none for an empty one."""
    small_batches(spark)
    ids = piece_tokens.encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids"), F.size(ids).alias("n_tokens"))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", remove_personal_data),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
