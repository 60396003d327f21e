"""Table writes: schema-checked appends, partition upserts and report files.

Tables are Parquet folders partitioned by ``snapshot_date`` only (a store id
such as ``00000007`` would otherwise be read back as a number). Rows are
sorted within each output file by the table's cluster columns, so Parquet
statistics prune the reads that filter on them.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators.silver import merge_upsert
from shelfline.schemas import SILVER, SILVER_KEYS, VERDICTS
from shelfline.session import fresh_path
from shelfline.sources.tables import read_parquet_table_or_empty

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """The rows to write do not have the table's columns and types."""


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has exactly the schema's columns and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if sorted(got) != sorted(want):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"schema mismatch: missing {missing}, unexpected {extra}")


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Each row is checked as it is written: a NULL in a required column fails the job.

    The failed job commits nothing, so the table stays as it was.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in columns:
            msg = f"NULL in required column {f.name} of {table}"
            c = F.when(c.isNull(), F.raise_error(F.lit(msg))).otherwise(c).alias(f.name)
        out.append(c)
    return df.select(*out)


def append_table(df: DataFrame, path: str, schema: T.StructType, required: list[str],
                 partition_by: str = "snapshot_date", cluster_by: list[str] | None = None) -> None:
    """Schema-checked append into a Parquet table partitioned by ``partition_by``."""
    check_schema(df, schema)
    rows = require_not_null(df.select(*[f.name for f in schema.fields]), required, path)
    rows = clustered_by_date(rows, cluster_by or [], partition_by)
    rows.write.mode("append").partitionBy(partition_by).parquet(path)


def gold_table(df: DataFrame, path: str, partition_by: str, keys: list[str]) -> DataFrame:
    """Append a report to a gold table whose key columns are never NULL; the table read back."""
    append_table(df, path, df.schema, [partition_by, *keys], partition_by, keys)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clustered_by_date(df: DataFrame, cluster_by: list[str], date_column: str = "snapshot_date") -> DataFrame:
    """Lay rows out for a date-partitioned write: rebalanced by date, sorted by the cluster keys.

    The rebalance lets adaptive execution split a hot date over several tasks
    and merge small dates, so each output file holds one date's contiguous
    keys and file counts stay near tasks plus dates; no sampling pass is needed.
    """
    return df.hint("rebalance", date_column).sortWithinPartitions(date_column, *cluster_by)


def upsert_partitions(spark: SparkSession, source: DataFrame, path: str,
                      schema: T.StructType = SILVER, keys: list[str] | None = None,
                      null_safe: bool = False, cluster_by: list[str] | None = None) -> list[dt.date]:
    """Merge ``source`` into the partitioned table at ``path``; rewrite only touched dates.

    The source is computed once and staged in the shared work folder (this
    also cuts its lineage). The target is read for the staged dates only
    (partition pruning), merged with ``merge_upsert`` and written back with
    dynamic partition overwrite, so untouched dates are never rewritten.
    Assumes one writer per table. Returns the dates rewritten.
    """
    keys = keys or SILVER_KEYS
    cluster_by = cluster_by if cluster_by is not None else [k for k in keys if k != "snapshot_date"]
    names = [f.name for f in schema.fields]
    stage = fresh_path(spark, "merge-source")
    source.select(*names).write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    # Distinct snapshot dates of one load: bounded by the calendar, not by rows.
    found = [r[0] for r in staged.select("snapshot_date").distinct().collect()]
    if any(d is None for d in found):
        raise ValueError("rows without snapshot_date cannot be merged into a partitioned table")
    dates = sorted(found)
    if not dates:
        return []
    target = read_parquet_table_or_empty(spark, path, schema).where(F.col("snapshot_date").isin(dates))
    merged = merge_upsert(target, staged, keys, null_safe)
    (clustered_by_date(merged, cluster_by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(path))
    return dates


def write_dates(df: DataFrame, path: str, cluster_by: list[str], extra_partition: str | None = None) -> None:
    """Overwrite the date partitions present in ``df`` (dynamic overwrite), clustered by keys."""
    parts = ["snapshot_date"] + ([extra_partition] if extra_partition else [])
    (clustered_by_date(df, cluster_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


# Timestamps in JSON lines keep microseconds and their offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_jsonl_by_day(df: DataFrame, root: str, day_column: str = "snapshot_day") -> None:
    """Append rows as JSON lines, one dataset (folder) per day."""
    (df.write.mode("append").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .partitionBy(day_column).json(root))


def read_jsonl(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines written by ``write_jsonl_by_day`` with an explicit schema."""
    return (spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(root)
            .select(*[f.name for f in schema.fields]))


# Headed CSV, '"' quotes with embedded quotes doubled, text kept byte for byte.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_folder(root: str, run_ts: dt.datetime) -> str:
    """``root/yyyy/MMM/dd/yyyyMMdd_HHmmss`` for a run time (English month abbreviation)."""
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    t = run_ts.astimezone(dt.timezone.utc) if run_ts.tzinfo else run_ts
    return (f"{root.rstrip('/')}/{t.year:04d}/{months[t.month - 1]}/{t.day:02d}/"
            f"{t:%Y%m%d_%H%M%S}")


def write_audit_report(verdicts: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Write verdicts once as headed CSV and once as JSON lines under the dated run folder.

    CSV quoting uses ``"`` with embedded quotes doubled. The verdicts are
    computed once: the JSON copy is written from the CSV just written, so an
    upstream labeler is never asked twice. Returns the folder.
    """
    folder = report_folder(root, run_ts)
    rows = verdicts.select(*[f.name for f in VERDICTS.fields])
    (rows.write.mode("error").options(**CSV_OPTIONS).option("encoding", "UTF-8")
     .csv(f"{folder}/verdicts.csv"))
    read_audit_csv(verdicts.sparkSession, folder).write.mode("error").json(f"{folder}/verdicts.jsonl")
    return folder


def read_audit_csv(spark: SparkSession, folder: str) -> DataFrame:
    # An empty string is written quoted; only an unquoted empty field reads as NULL.
    return (spark.read.schema(VERDICTS).options(**CSV_OPTIONS).option("multiLine", True)
            .option("nullValue", "\\N").csv(f"{folder}/verdicts.csv"))


def read_audit_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(VERDICTS).json(f"{folder}/verdicts.jsonl")
