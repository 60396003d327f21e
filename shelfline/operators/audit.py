"""Relevance audit: silver candidates per catalogue term, labelled PASS / FAIL / UNCLEAR.

Candidates are the distinct (description, categories) pairs of a term's
silver rows, ranked by description then categories. Each term's first 1000
are cut into batches of 25 and sent to a labeler, whose replies are
reconciled into exactly one verdict per candidate.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.text import strip_ws, text_norm
from shelfline.operators.matching import attach_rules, with_description_norm
from shelfline.session import staged

CANDIDATE_LIMIT = 1000
BATCH_SIZE = 25
LABELS = ["PASS", "FAIL", "UNCLEAR"]
INVALID_LABEL_REASON = "Invalid label returned"
MISSING_IDX_REASON = "Missing idx in model output"
NO_REPLY_REASON = "No usable reply"

# A reply is wrapped as {"reply": ...} before parsing, so that text behind its end makes it invalid.
_REPLY_SCHEMA = "struct<reply: struct<results: array<struct<idx: bigint, label: string, reason: string>>>>"


def _ranked(silver: DataFrame, terms: DataFrame) -> tuple[DataFrame, Window]:
    pairs = (silver.join(terms.select(F.col("term").alias("search_term")), "search_term", "left_semi")
             .select("search_term", "description", "categories").distinct())
    w = Window.partitionBy("search_term").orderBy(
        F.col("description").asc_nulls_first(), F.col("categories").asc_nulls_first())
    return pairs, w


def _finish(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "search_term", "idx",
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("categories", F.lit("")).alias("categories"))


def rank_within_groups(df: DataFrame, group: str, order: list[str], stage_path: str,
                       rank_name: str = "idx") -> DataFrame:
    """Zero-based rank of each row inside its group, without gathering a group in one task.

    Rows are range-partitioned and sorted on (group, order...), so a large
    group is split over several tasks, and tagged with an id that increases
    in sort order inside each task. The input and the tagged table are each
    written once under ``stage_path`` (the ids must not be recomputed). A small table of
    (task, group) row counts, at most tasks + groups rows, gives each slice
    its offset: the rows of the same group in earlier tasks. Rank = offset +
    position inside the slice. NULLs sort first. Ties must not occur: order
    on enough columns to make rows unique within a group.
    """
    spark = df.sparkSession
    keys = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    # The input is staged first: the range partitioner samples its input in a
    # separate job, which must not recompute the (possibly expensive) input.
    df.write.mode("overwrite").parquet(f"{stage_path}/input")
    source = spark.read.schema(df.schema).parquet(f"{stage_path}/input")
    tagged = (source.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id()))
    tagged.write.mode("overwrite").parquet(f"{stage_path}/ranked")
    staged = spark.read.parquet(f"{stage_path}/ranked")
    slices = staged.groupBy("_task", group).agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    j = staged.join(F.broadcast(slices.select("_task", group, "_first", "_offset")), ["_task", group])
    rank = (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int")
    return j.withColumn(rank_name, rank).drop("_task", "_id", "_first", "_offset")


def audit_candidates(silver: DataFrame, terms: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Distinct (description, categories) per chosen term, ranked; ``idx`` zero-based.

    ``terms`` has a ``term`` column; a silver row belongs to a term when its
    stored ``search_term`` equals it exactly. NULL becomes ``""`` after ranking.
    With ``stage_path`` the ranking is distributed (``rank_within_groups``), so
    a term with very many distinct candidates is split over tasks; without it
    a window per term ranks them.
    """
    pairs, w = _ranked(silver, terms)
    if stage_path:
        ranked = rank_within_groups(pairs, "search_term", ["description", "categories"], stage_path)
    else:
        ranked = pairs.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    return _finish(ranked)


def limit_per_term(silver: DataFrame, terms: DataFrame, n: int = CANDIDATE_LIMIT) -> DataFrame:
    """The first ``n`` candidates of each term in candidate order (a prefix, not a sample).

    The rank filter is planned as a window group limit, so each task keeps at
    most ``n`` rows per term before the shuffle.
    """
    pairs, w = _ranked(silver, terms)
    ranked = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return _finish(ranked.withColumn("idx", (F.col("_r") - 1).cast("int")))


def assign_batches(candidates: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """``batch = idx div size`` and ``position`` inside it."""
    batch = F.floor(F.col("idx") / size).cast("int")
    return candidates.select(
        "search_term", batch.alias("batch"), (F.col("idx") - batch * size).cast("int").alias("position"),
        "idx", "description", "categories")


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply used per (search_term, batch): latest ``received_at``, then greatest attempt."""
    return replies.groupBy("search_term", "batch").agg(
        F.max_by("reply", F.struct("received_at", "attempt")).alias("reply"))


def reply_results(reply: F.Column) -> F.Column:
    """The results of a reply; NULL unless it is one JSON object with a list of result objects."""
    wrapped = F.concat(F.lit('{"reply":'), reply, F.lit("}"))
    # Text behind the object could go on with the one around it, which then has further keys.
    alone = F.size(F.json_object_keys(wrapped)) == 1
    return F.when(alone, F.from_json(wrapped, _REPLY_SCHEMA).getField("reply").getField("results"))


def verdict(results: F.Column, idx: F.Column, no_reply: F.Column) -> list[F.Column]:
    """``label`` and ``reason`` of a candidate: its last result in the reply, trimmed and checked.

    Without a usable reply it is UNCLEAR for the reason ``no_reply``.
    """
    own = F.try_element_at(F.filter(results, lambda r: r["idx"] == idx), F.lit(-1))
    label, reason = F.upper(strip_ws(own["label"])), F.coalesce(strip_ws(own["reason"]), F.lit(""))
    valid = F.coalesce(label.isin(LABELS), F.lit(False))
    return [
        F.when(valid, label).otherwise(F.lit("UNCLEAR")).alias("label"),
        F.when(results.isNull(), no_reply).when(own.isNull(), F.lit(MISSING_IDX_REASON))
        .when(valid | (reason != ""), reason).otherwise(F.lit(INVALID_LABEL_REASON)).alias("reason"),
    ]


def reconcile_verdicts(batches: DataFrame, replies: DataFrame) -> DataFrame:
    """Exactly one verdict per candidate from the labeler replies.

    ``batches`` is ``assign_batches`` output; ``replies`` has ``search_term``,
    ``batch``, ``attempt``, ``reply`` and ``received_at``. Unknown indexes are
    ignored, a missing one is UNCLEAR, and a batch without a usable reply
    is UNCLEAR throughout.
    """
    read = latest_replies(replies).select("search_term", "batch", reply_results(F.col("reply")).alias("_results"))
    joined = batches.join(read, ["search_term", "batch"], "left")
    return joined.select("search_term", "idx", *verdict(F.col("_results"), F.col("idx"), F.lit(NO_REPLY_REASON)),
                         "description", "categories")


def replayed_calls(replies: DataFrame, attempts: int = 5, first_wait: int = 2) -> DataFrame:
    """What a labeler that gives the logged replies of a batch in turn would be asked.

    Per (search_term, batch): the first usable ``reply`` within ``attempts`` calls (NULL without one), the number of calls
    (``attempts``) and the seconds waited between them (``wait_seconds``), which double after each failed call.
    """
    turn = Window.partitionBy("search_term", "batch").orderBy("received_at", "attempt", "reply")
    calls = replies.withColumn("call", F.row_number().over(turn)).where(F.col("call") <= attempts)
    results = reply_results(F.col("reply"))
    usable = F.coalesce(results.isNotNull() & F.forall(results, lambda r: r.isNotNull()), F.lit(False))
    first = calls.groupBy("search_term", "batch").agg(F.min(F.when(usable, F.struct("call", "reply"))).alias("good"))
    return first.select("search_term", "batch", "good.reply", *_asked(F.col("good.call"), attempts, first_wait))


def _asked(call: F.Column, attempts: int, first_wait: int) -> list[F.Column]:
    """Calls and waits until the good call, or all of them without one."""
    asked = F.coalesce(call, F.lit(attempts))
    return [asked.cast("int").alias("attempts"), (first_wait * (F.pow(F.lit(2), asked - 1) - 1)).cast("int").alias("wait_seconds")]


def replay_labeler(batches: DataFrame, replies: DataFrame, attempts: int = 5, first_wait: int = 2) -> DataFrame:
    """A verdict for every row of ``batches`` from replayed calls, with the calls and waits of its batch."""
    read = replayed_calls(replies, attempts, first_wait).withColumn("_results", reply_results(F.col("reply")))
    never = _asked(F.lit(None), attempts, first_wait)
    joined = batches.join(read, ["search_term", "batch"], "left")
    return joined.select("search_term", "idx", *verdict(F.col("_results"), F.col("idx"), F.lit(NO_REPLY_REASON)), "description", "categories",
                         *[F.coalesce(c, n).alias(c) for c, n in zip(("attempts", "wait_seconds"), never)])


def audit_summary(terms: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per chosen term: rows, pass, fail, unclear and has_rows (zero for terms without candidates)."""
    counts = verdicts.groupBy("search_term").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == "PASS").alias("pass"),
        F.count_if(F.col("label") == "FAIL").alias("fail"),
        F.count_if(F.col("label") == "UNCLEAR").alias("unclear"))
    j = terms.select(F.col("term").alias("search_term")).join(counts, "search_term", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "search_term", *[F.coalesce(c, zero).alias(c) for c in ["rows", "pass", "fail", "unclear"]],
        (F.coalesce("rows", zero) > 0).alias("has_rows"))


# ---------------------------------------------------------------- live labelling

Labeler = Callable[[str, list[dict]], str]

LABELLED = T.StructType([
    T.StructField("search_term", T.StringType()), T.StructField("batch", T.IntegerType()),
    T.StructField("idx", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("attempts", T.IntegerType()),
])


_ASKED = T.StructType([
    T.StructField("search_term", T.StringType()), T.StructField("batch", T.IntegerType()),
    T.StructField("idx", T.IntegerType()), T.StructField("reply", T.StringType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("error", T.StringType()),
])


def has_results(reply: str) -> bool:
    """Whether a reply can be used, which decides if the labeler is asked again."""
    try:
        results = json.loads(reply)["results"]
    except (KeyError, TypeError, ValueError):
        return False
    return isinstance(results, list) and all(isinstance(r, dict) for r in results)


def ask_labeler(candidates: pd.DataFrame, labeler: Labeler, attempts: int, first_wait: float) -> pd.DataFrame:
    """Ask for one batch until a reply can be used; the wait between attempts doubles each time."""
    rows = candidates.sort_values("idx")
    asked = rows[["idx", "description", "categories"]].to_dict("records")
    reply, error, attempt = None, None, 0
    while reply is None and attempt < attempts:
        if attempt:
            time.sleep(first_wait * 2 ** (attempt - 1))
        attempt += 1
        try:
            answer = labeler(str(rows["search_term"].iloc[0]), asked)
            reply, error = (answer, None) if has_results(answer) else (None, NO_REPLY_REASON)
        except Exception as exc:  # the labeler is caller code; any failure is retried
            error = type(exc).__name__
    return rows[["search_term", "batch", "idx"]].assign(reply=reply, attempts=attempt, error=error)


def label_batches(batches: DataFrame, labeler: Labeler, attempts: int = 5,
                  max_concurrency: int | None = None, first_wait: float = 2.0) -> DataFrame:
    """Send each (term, batch) to ``labeler(term, rows) -> reply`` with up to ``attempts`` tries.

    After a failed try it waits ``first_wait`` seconds, then twice as long each time, so
    a labeler that limits its rate can recover. A group is at most one batch of
    candidates. After the last failed attempt the whole batch is UNCLEAR with the
    error as reason. ``max_concurrency`` caps parallel calls by limiting partitions.
    Persist the result before using it twice: a re-run asks the labeler again.
    """
    src = batches.select("search_term", "batch", "idx", "description", "categories")
    if max_concurrency:
        src = src.repartition(max_concurrency, "search_term", "batch")
    asked = src.groupBy("search_term", "batch").applyInPandas(
        lambda candidates: ask_labeler(candidates, labeler, attempts, first_wait), schema=_ASKED)
    results = asked.withColumn("_results", reply_results(F.col("reply")))
    return results.select("search_term", "batch", "idx",
                          *verdict(F.col("_results"), F.col("idx"), F.coalesce("error", F.lit(NO_REPLY_REASON))), "attempts")


def word_labeler(term: str, rows: list[dict]) -> str:
    """A deterministic stand-in labeler: PASS when every word of the term is a whole word
    of the description, else FAIL. It catches substring false positives ("oat" in "goat").
    """
    import re

    words = [w for w in re.split(r"[^a-z0-9]+", term.lower()) if w]
    results = []
    for r in rows:
        desc = set(w for w in re.split(r"[^a-z0-9]+", (r["description"] or "").lower()) if w)
        missing = [w for w in words if w not in desc]
        label = "FAIL" if missing else "PASS"
        reason = f"missing word: {missing[0]}" if missing else "all words present"
        results.append({"idx": r["idx"], "label": label, "reason": reason})
    return json.dumps({"results": results})



def suggest_exclusion_phrases(verdicts: DataFrame, rules: DataFrame) -> DataFrame:
    """Words and word pairs of a term's FAIL descriptions that no PASS description and not the term itself contains.

    As exclusion phrases of the term's rule they would reject ``fail_rows`` and ``unclear_rows`` of the audited rows
    and none that passed. Descriptions are compared in the form that the rule's exclusions see.

    An audit has at most ``CANDIDATE_LIMIT`` rows per term, so each term's descriptions fit in one row.
    """
    cleaned = with_description_norm(attach_rules(verdicts, rules)).select("search_term", "label", "description_norm")

    def described(label: str) -> F.Column:
        return F.collect_list(F.when(F.col("label") == label, F.col("description_norm")))

    # No phrase has a line end, so none is found across two descriptions.
    terms = staged(cleaned.groupBy("search_term").agg(
        described("FAIL").alias("failed"), described("UNCLEAR").alias("unclear"), F.array_join(described("PASS"), "\n").alias("passed")),
        "audited-descriptions")

    def phrases(description: F.Column) -> F.Column:
        words = F.filter(F.split(description, " "), lambda w: w != "")
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))

    def rows_with(descriptions: str, phrase: F.Column) -> F.Column:
        return F.size(F.filter(descriptions, lambda d: d.contains(phrase))).cast("long")

    offered = F.array_distinct(F.flatten(F.transform("failed", phrases)))
    fitting = F.filter(offered, lambda p: ~F.col("passed").contains(p) & ~F.col("term_text").contains(p))
    counted = F.transform(fitting, lambda p: F.struct(
        p.alias("phrase"), rows_with("failed", p).alias("fail_rows"), rows_with("unclear", p).alias("unclear_rows")))
    return terms.withColumn("term_text", text_norm("search_term")).select("search_term", F.inline(counted))
